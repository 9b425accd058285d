-- top_diseases_per_hospital: reference statement of what the query returns (DuckDB SQL over the source tables).
SELECT hospitalid, CAST(rank AS INTEGER) AS rank, diseaseid, visits, total_cost FROM (
    SELECT hospitalid, diseaseid, visits, total_cost,
           row_number() OVER (PARTITION BY hospitalid ORDER BY total_cost DESC, visits DESC, diseaseid ASC) AS rank
    FROM (SELECT hospitalid, diseaseid, count(*) AS visits, CAST(sum(allcost) AS DECIMAL(28,2)) AS total_cost
          FROM visit_record
          WHERE hospitalid IS NOT NULL AND diseaseid IS NOT NULL AND allcost IS NOT NULL
          GROUP BY hospitalid, diseaseid)
) WHERE rank <= 10
