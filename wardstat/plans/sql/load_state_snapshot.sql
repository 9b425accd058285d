-- load_state_snapshot: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT * FROM history_totals
