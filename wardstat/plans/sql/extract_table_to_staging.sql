-- extract_table_to_staging: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT 'record' AS kind, coalesce(CAST(recordid AS VARCHAR), '') || chr(9) || coalesce(CAST(hospitalid AS VARCHAR), '') || chr(9) || coalesce(CAST(diseaseid AS VARCHAR), '') || chr(9) || coalesce(CAST(departmentid AS VARCHAR), '') || chr(9) || coalesce(CAST(doctorid AS VARCHAR), '') || chr(9) || coalesce(CAST(flag AS VARCHAR), '') || chr(9) || coalesce(strftime(starttime, '%Y-%m-%d'), '') || chr(9) || coalesce(strftime(endtime, '%Y-%m-%d'), '') || chr(9) || coalesce(CAST(CAST(allcost AS DECIMAL(38,2)) AS VARCHAR), '') || chr(9) || coalesce(CAST(isrecovery AS VARCHAR), '') AS line
FROM visit_record WHERE batch_date = DATE '2026-12-27'
UNION ALL
SELECT 'reimburse', coalesce(CAST(recordid AS VARCHAR), '') || chr(9) || coalesce(strftime(reimbursetime, '%Y-%m-%d'), '') || chr(9) || coalesce(CAST(CAST(recost AS DECIMAL(38,2)) AS VARCHAR), '')
FROM reimbursement WHERE batch_date = DATE '2026-12-27'
