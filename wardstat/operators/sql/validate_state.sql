-- validate_state: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT hospitalid, 'null_measure' AS rule FROM history_totals WHERE hcount IS NULL OR hcost IS NULL OR hreimburse IS NULL OR hrecovery IS NULL OR hday IS NULL OR ocount IS NULL OR ocost IS NULL OR oreimburse IS NULL OR orecovery IS NULL OR oday IS NULL
UNION
SELECT hospitalid, 'negative' FROM history_totals WHERE hcount < 0 OR hcost < 0 OR hreimburse < 0 OR hrecovery < 0 OR hday < 0 OR ocount < 0 OR ocost < 0 OR oreimburse < 0 OR orecovery < 0 OR oday < 0
UNION
SELECT hospitalid, 'recovery_exceeds_count' FROM history_totals WHERE hrecovery > hcount OR orecovery > ocount
UNION
SELECT hospitalid, 'oday_mismatch' FROM history_totals WHERE oday <> ocount
UNION
SELECT hospitalid, 'cost_without_visits' FROM history_totals WHERE (hcount = 0 AND hcost <> 0) OR (ocount = 0 AND ocost <> 0)
UNION
SELECT hospitalid, 'unknown_hospital' FROM history_totals WHERE hospitalid NOT IN (SELECT id FROM hospital_list)
UNION
SELECT hospitalid, 'duplicate_key' FROM history_totals GROUP BY hospitalid HAVING count(*) > 1
