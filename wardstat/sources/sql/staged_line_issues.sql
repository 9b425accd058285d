-- staged_line_issues: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT * FROM (
    SELECT 'record' AS kind, line, list_filter([
        CASE WHEN line = '' OR len(p) < 10 OR NOT regexp_full_match(p[6], '[+-]?[0-9]+')
                  OR NOT regexp_full_match(p[10], '[+-]?[0-9]+')
                  OR NOT regexp_full_match(p[9], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN 'fatal' END,
        CASE WHEN len(p) > 10 THEN 'extra_fields' END,
        CASE WHEN p[1] = '' OR p[2] = '' OR p[3] = '' OR p[4] = '' OR p[5] = '' THEN 'empty_id' END,
        CASE WHEN coalesce((p[7] <> '' AND CASE WHEN regexp_full_match(p[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[7], '%Y-%m-%d') AS DATE) END IS NULL), false) OR coalesce((p[8] <> '' AND CASE WHEN regexp_full_match(p[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[8], '%Y-%m-%d') AS DATE) END IS NULL), false) THEN 'bad_date' END,
        CASE WHEN p[7] = '' OR p[8] = '' THEN 'missing_date' END,
        CASE WHEN p[6] IS NOT NULL AND coalesce(TRY_CAST(p[6] AS INTEGER) NOT IN (1, 2), true) THEN 'unknown_flag' END,
        CASE WHEN regexp_matches(p[9], '[.][0-9]{3,}') THEN 'sub_cent' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM (SELECT line, string_split(line, chr(9)) AS p FROM visit_lines)
    UNION ALL
    SELECT 'reimburse' AS kind, line, list_filter([
        CASE WHEN line = '' OR len(p) < 3
                  OR NOT regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN 'fatal' END,
        CASE WHEN len(p) > 3 THEN 'extra_fields' END,
        CASE WHEN p[1] = '' THEN 'empty_id' END,
        CASE WHEN p[2] <> '' AND CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[2], '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_date' END,
        CASE WHEN p[2] = '' THEN 'missing_date' END,
        CASE WHEN regexp_matches(p[3], '[.][0-9]{3,}') THEN 'sub_cent' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM (SELECT line, string_split(line, chr(9)) AS p FROM payment_lines)
) WHERE len(issues) > 0
