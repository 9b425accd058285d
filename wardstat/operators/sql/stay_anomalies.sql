-- stay_anomalies: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT recordid, hospitalid, flag, starttime, endtime, batch_date,
       CASE WHEN starttime IS NULL THEN 'missing_start' WHEN endtime IS NULL THEN 'missing_end' ELSE 'reversed' END AS issue
FROM visit_record
WHERE starttime IS NULL OR endtime IS NULL OR endtime < starttime
