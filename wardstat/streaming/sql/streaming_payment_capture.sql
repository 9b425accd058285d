-- streaming_payment_capture: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT * FROM (
    SELECT v.recordid, v.hospitalid, v.batch_date, v.allcost,
           (SELECT CAST(sum(r.recost) AS DECIMAL(28,2)) FROM reimbursement r
            WHERE r.recordid = v.recordid
              AND r.batch_date BETWEEN v.batch_date AND CAST(v.batch_date + INTERVAL 56 DAYS AS DATE)) AS allrecost
    FROM visit_record v
) WHERE allrecost IS NOT NULL
