-- orphan_payments: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT batch_date,
       count(*) FILTER (WHERE recordid IS NOT NULL AND recordid NOT IN (SELECT recordid FROM visit_record)) AS orphan_rows,
       CAST(coalesce(sum(recost) FILTER (WHERE recordid IS NOT NULL AND recordid NOT IN (SELECT recordid FROM visit_record)), 0) AS DECIMAL(28,2)) AS orphan_amount,
       count(*) FILTER (WHERE recordid IS NULL) AS null_id_rows
FROM reimbursement GROUP BY batch_date
