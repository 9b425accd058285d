-- payment_delay_stats: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT v.hospitalid, count(*) AS pairs,
       CAST(min(p.reimbursetime - v.endtime) AS INTEGER) AS min_delay,
       CAST(max(p.reimbursetime - v.endtime) AS INTEGER) AS max_delay,
       avg(CAST(p.reimbursetime - v.endtime AS DOUBLE)) AS mean_delay
FROM visit_record v JOIN reimbursement p ON v.recordid = p.recordid
WHERE v.endtime IS NOT NULL AND p.reimbursetime IS NOT NULL
GROUP BY v.hospitalid
