-- cost_outlier_visits: reference statement of what the query returns (DuckDB SQL over the source tables).
WITH base AS (
    SELECT * FROM visit_record WHERE hospitalid IS NOT NULL AND flag IS NOT NULL AND allcost IS NOT NULL
),
stats AS (
    SELECT hospitalid, flag, avg(CAST(allcost AS DOUBLE)) AS group_mean, stddev_pop(CAST(allcost AS DOUBLE)) AS group_std
    FROM base GROUP BY hospitalid, flag
)
SELECT b.recordid, b.hospitalid, b.flag, b.allcost, s.group_mean, s.group_std,
       (CAST(b.allcost AS DOUBLE) - s.group_mean) / s.group_std AS z
FROM base b JOIN stats s ON b.hospitalid = s.hospitalid AND b.flag = s.flag
WHERE s.group_std > 0 AND CAST(b.allcost AS DOUBLE) > s.group_mean + 3 * s.group_std
