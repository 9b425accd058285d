-- unpaid_visits: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT hospitalid, flag,
       count(*) FILTER (WHERE NOT in_batch) AS unpaid_in_batch,
       count(*) FILTER (WHERE NOT any_batch) AS never_paid,
       CAST(coalesce(sum(allcost) FILTER (WHERE NOT in_batch), 0) AS DECIMAL(28,2)) AS unpaid_cost
FROM (SELECT v.*,
             EXISTS (SELECT 1 FROM reimbursement p WHERE p.recordid = v.recordid AND p.batch_date = v.batch_date) AS in_batch,
             EXISTS (SELECT 1 FROM reimbursement p WHERE p.recordid = v.recordid) AS any_batch
      FROM visit_record v)
GROUP BY hospitalid, flag HAVING count(*) FILTER (WHERE NOT in_batch) > 0
