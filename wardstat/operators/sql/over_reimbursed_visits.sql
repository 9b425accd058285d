-- over_reimbursed_visits: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT v.recordid, v.hospitalid, v.batch_date, v.allcost, p.allrecost
FROM (SELECT DISTINCT * FROM visit_record) v
JOIN (SELECT recordid, CAST(sum(recost) AS DECIMAL(28,2)) AS allrecost FROM reimbursement GROUP BY recordid) p
  ON v.recordid = p.recordid
WHERE p.allrecost > v.allcost
