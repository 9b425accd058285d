-- unknown_reference_ids: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT 'hospital' AS kind, hospitalid AS id, count(*) AS rows FROM visit_record
WHERE hospitalid IS NOT NULL AND hospitalid NOT IN (SELECT id FROM hospital_list)
GROUP BY hospitalid
UNION ALL
SELECT 'disease' AS kind, diseaseid AS id, count(*) AS rows FROM visit_record
WHERE diseaseid IS NOT NULL AND diseaseid NOT IN (SELECT id FROM disease_list)
GROUP BY diseaseid
UNION ALL
SELECT 'department' AS kind, departmentid AS id, count(*) AS rows FROM visit_record
WHERE departmentid IS NOT NULL AND departmentid NOT IN (SELECT id FROM department_list)
GROUP BY departmentid
UNION ALL
SELECT 'doctor' AS kind, doctorid AS id, count(*) AS rows FROM visit_record
WHERE doctorid IS NOT NULL AND doctorid NOT IN (SELECT id FROM doctor_list)
GROUP BY doctorid
