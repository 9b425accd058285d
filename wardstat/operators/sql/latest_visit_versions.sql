-- latest_visit_versions: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT DISTINCT v.* FROM visit_record v
WHERE v.batch_date = (SELECT max(batch_date) FROM visit_record w WHERE w.recordid = v.recordid)
