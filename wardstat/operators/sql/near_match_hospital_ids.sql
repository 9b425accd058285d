-- near_match_hospital_ids: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT v.hospitalid, l.id AS list_id, count(*) AS rows
FROM visit_record v
JOIN (SELECT DISTINCT id FROM hospital_list WHERE id <> '') l
  ON lower(regexp_replace(v.hospitalid, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(l.id, '^\s+|\s+$', '', 'g'))
WHERE v.hospitalid NOT IN (SELECT id FROM hospital_list)
GROUP BY v.hospitalid, l.id
