-- late_payments: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT p.recordid, p.recost, p.batch_date, v.visit_batch, CAST(p.batch_date - v.visit_batch AS INTEGER) AS days_late
FROM reimbursement p
JOIN (SELECT recordid, min(batch_date) AS visit_batch FROM visit_record GROUP BY recordid) v ON p.recordid = v.recordid
WHERE p.batch_date > v.visit_batch
