-- case_mix_indicators: reference statement with each visit's own expectation (DuckDB SQL over the source tables).
WITH used AS (
  SELECT * FROM visit_record v WHERE flag IN (1, 2) AND EXISTS (SELECT 1 FROM reimbursement p WHERE p.recordid = v.recordid)
), expected AS (
  SELECT *,
    CASE WHEN isrecovery IS NOT NULL THEN avg(isrecovery) OVER (PARTITION BY diseaseid, flag) END AS e_recovery,
    CASE WHEN allcost IS NOT NULL THEN avg(CAST(allcost AS DOUBLE)) OVER (PARTITION BY diseaseid, flag) END AS e_cost
  FROM used
), sums AS (
  SELECT hospitalid, flag, count(*) AS visits, CAST(coalesce(sum(isrecovery), 0) AS BIGINT) AS recoveries,
    coalesce(sum(e_recovery), 0) AS expected_recoveries, CAST(coalesce(sum(allcost), 0) AS DECIMAL(28, 2)) AS cost,
    coalesce(sum(e_cost), 0) AS expected_cost
  FROM expected GROUP BY hospitalid, flag
)
SELECT hospitalid, flag, visits, recoveries, expected_recoveries, recoveries / nullif(expected_recoveries, 0) AS recovery_ratio,
  cost, expected_cost, CAST(cost AS DOUBLE) / nullif(expected_cost, 0) AS cost_ratio
FROM sums
