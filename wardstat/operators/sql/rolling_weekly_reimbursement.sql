-- rolling_weekly_reimbursement: reference statement of what the query returns (DuckDB SQL over the source tables).
WITH weekly AS (
    SELECT v.hospitalid, p.batch_date, CAST(sum(p.recost) AS DECIMAL(28,2)) AS amount
    FROM reimbursement p
    JOIN (SELECT DISTINCT recordid, hospitalid FROM visit_record WHERE hospitalid IS NOT NULL) v ON p.recordid = v.recordid
    GROUP BY v.hospitalid, p.batch_date
)
SELECT hospitalid, batch_date, amount,
       CAST(sum(amount) OVER (PARTITION BY hospitalid ORDER BY batch_date
                              RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS rolling_4w
FROM weekly
