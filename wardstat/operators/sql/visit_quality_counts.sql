-- visit_quality_counts: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT batch_date, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_record d WHERE d.batch_date = v.batch_date)) AS repeated_rows,
       count(*) FILTER (WHERE hospitalid IS NULL) AS null_hospital,
       count(*) FILTER (WHERE flag IS NULL OR flag NOT IN (1, 2)) AS unknown_flag,
       count(*) FILTER (WHERE endtime IS NULL) AS missing_end,
       count(*) FILTER (WHERE endtime < starttime) AS reversed_stay,
       count(*) FILTER (WHERE allcost IS NULL OR allcost <= 0) AS nonpositive_cost,
       count(*) FILTER (WHERE isrecovery IS NULL OR isrecovery NOT IN (0, 1)) AS bad_recovery
FROM visit_record v GROUP BY batch_date
