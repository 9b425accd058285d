-- length_of_stay_histogram: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT hospitalid, CAST(endtime - starttime + 1 AS INTEGER) AS stay_days, count(*) AS visits
FROM visit_record WHERE flag = 1 AND starttime IS NOT NULL AND endtime IS NOT NULL
GROUP BY hospitalid, stay_days
