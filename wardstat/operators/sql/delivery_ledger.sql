-- delivery_ledger: reference statement that looks every row up by itself (DuckDB SQL over the source tables).
WITH paid AS (
  SELECT v.*, EXISTS (SELECT 1 FROM reimbursement p WHERE p.recordid = v.recordid AND p.batch_date = v.batch_date) AS is_paid
  FROM visit_record v
), both_types AS (
  SELECT batch_date, hospitalid FROM paid WHERE is_paid AND flag IN (1, 2) GROUP BY ALL HAVING count(DISTINCT flag) = 2
), visits AS (
  SELECT recordid, batch_date, allcost, CASE
    WHEN NOT is_paid THEN 'unpaid'
    WHEN hospitalid IS NULL THEN 'no_hospital'
    WHEN flag IS NULL OR flag NOT IN (1, 2) THEN 'other_flag'
    WHEN EXISTS (SELECT 1 FROM both_types b WHERE b.batch_date = v.batch_date AND b.hospitalid = v.hospitalid) THEN 'merged'
    ELSE 'one_sided' END AS outcome
  FROM paid v
), payments AS (
  SELECT batch_date, recost, CASE
    WHEN NOT EXISTS (SELECT 1 FROM visits v WHERE v.recordid = p.recordid) THEN 'no_visit'
    WHEN NOT EXISTS (SELECT 1 FROM visits v WHERE v.recordid = p.recordid AND v.batch_date = p.batch_date) THEN 'other_batch'
    WHEN EXISTS (SELECT 1 FROM visits v WHERE v.recordid = p.recordid AND v.batch_date = p.batch_date AND v.outcome = 'merged') THEN 'merged'
    ELSE 'visit_left_out' END AS outcome
  FROM reimbursement p
)
SELECT batch_date, 'visit' AS kind, outcome, count(*) AS rows, CAST(coalesce(sum(allcost), 0) AS DECIMAL(28, 2)) AS amount FROM visits GROUP BY ALL
UNION ALL
SELECT batch_date, 'payment', outcome, count(*), CAST(coalesce(sum(recost), 0) AS DECIMAL(28, 2)) FROM payments GROUP BY ALL
