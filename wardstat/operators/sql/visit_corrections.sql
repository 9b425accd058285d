-- visit_corrections: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT recordid, count(*) AS versions, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT coalesce(CAST(allcost AS VARCHAR), 'NULL')) > 1 AS cost_changed
FROM (SELECT DISTINCT * FROM visit_record)
GROUP BY recordid HAVING count(*) >= 2
