-- length_of_stay: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT recordid, batch_date, flag, CAST(endtime - starttime + 1 AS INTEGER) AS stay_days FROM visit_record
