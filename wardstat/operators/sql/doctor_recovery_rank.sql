-- doctor_recovery_rank: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT departmentid, doctorid, visits, recoveries, recovery_rate,
       CAST(rank() OVER (PARTITION BY departmentid ORDER BY recovery_rate DESC, visits DESC) AS INTEGER) AS rank
FROM (SELECT departmentid, doctorid, count(*) AS visits, CAST(sum(isrecovery) AS BIGINT) AS recoveries,
             CAST(sum(isrecovery) AS DOUBLE) / count(*) AS recovery_rate
      FROM visit_record
      WHERE flag = 1 AND departmentid IS NOT NULL AND doctorid IS NOT NULL AND isrecovery IS NOT NULL
      GROUP BY departmentid, doctorid)
