-- archive_staged_batch: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT 'record' AS kind, DATE '2027-01-03' AS run_date, 'b1' AS batch_id, line FROM visit_lines
UNION ALL
SELECT 'reimburse', DATE '2027-01-03', 'b1', line FROM payment_lines
