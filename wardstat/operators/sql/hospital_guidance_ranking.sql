-- hospital_guidance_ranking: reference statement of what the query returns (DuckDB SQL over the source tables).
WITH ind AS (
    SELECT hospitalid, hcount,
           CAST(hcost AS DOUBLE) / NULLIF(CAST(hcount AS DOUBLE), 0) AS havgcost,
           CAST(hreimburse AS DOUBLE) / NULLIF(CAST(hcount AS DOUBLE), 0) AS havgreimburse,
           CAST(hreimburse AS DOUBLE) / NULLIF(CAST(hcost AS DOUBLE), 0) AS havgreproportion,
           CAST(hday AS DOUBLE) / NULLIF(CAST(hcount AS DOUBLE), 0) AS havgday,
           CAST(hrecovery AS DOUBLE) / NULLIF(CAST(hcount AS DOUBLE), 0) AS havgfinproportion,
           ocount,
           CAST(ocost AS DOUBLE) / NULLIF(CAST(ocount AS DOUBLE), 0) AS oavgcost,
           CAST(oreimburse AS DOUBLE) / NULLIF(CAST(ocount AS DOUBLE), 0) AS oavgreimburse,
           CAST(oreimburse AS DOUBLE) / NULLIF(CAST(ocost AS DOUBLE), 0) AS oavgreproportion,
           CAST(orecovery AS DOUBLE) / NULLIF(CAST(ocount AS DOUBLE), 0) AS oavgfinproportion
    FROM history_totals
)
SELECT hospitalid,
       CAST(row_number() OVER (ORDER BY havgfinproportion DESC NULLS LAST, havgcost ASC NULLS LAST, hospitalid ASC) AS INTEGER) AS hrank,
       CAST(row_number() OVER (ORDER BY oavgfinproportion DESC NULLS LAST, oavgcost ASC NULLS LAST, hospitalid ASC) AS INTEGER) AS orank,
       havgfinproportion, oavgfinproportion
FROM ind
