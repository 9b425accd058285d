-- inpatient_census: reference statement that counts every single day (DuckDB SQL over the source tables).
WITH latest AS (
  SELECT * FROM visit_record v WHERE batch_date = (SELECT max(batch_date) FROM visit_record w WHERE w.recordid = v.recordid)
), days AS (
  SELECT hospitalid, recordid, CAST(unnest(generate_series(starttime, endtime, INTERVAL 1 DAY)) AS DATE) AS day
  FROM latest WHERE flag = 1 AND hospitalid IS NOT NULL AND endtime >= starttime
), held AS (
  SELECT hospitalid, day, count(DISTINCT recordid) AS patients FROM days GROUP BY ALL
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY hospitalid, patients ORDER BY day) AS INTEGER) AS run FROM held
)
SELECT hospitalid, min(day) AS from_day, max(day) AS to_day, patients FROM numbered GROUP BY hospitalid, patients, run
