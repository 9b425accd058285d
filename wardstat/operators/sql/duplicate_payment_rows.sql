-- duplicate_payment_rows: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT recordid, reimbursetime, recost, batch_date, count(*) AS copies
FROM reimbursement GROUP BY ALL HAVING count(*) > 1
