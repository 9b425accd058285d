-- inpatient_totals: reference statement of what the query returns (DuckDB SQL over the source tables).
WITH staged_visit AS (
    SELECT p[1] AS recordid, p[2] AS hospitalid, p[3] AS diseaseid, p[4] AS departmentid, p[5] AS doctorid,
           CAST(p[6] AS INTEGER) AS flag,
           CASE WHEN regexp_full_match(p[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[7], '%Y-%m-%d') AS DATE) END AS starttime,
           CASE WHEN regexp_full_match(p[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[8], '%Y-%m-%d') AS DATE) END AS endtime,
           CAST(round(CAST(p[9] AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS allcost,
           CAST(p[10] AS INTEGER) AS isrecovery
    FROM (SELECT string_split(line, chr(9)) AS p FROM visit_lines)
),
staged_payment AS (
    SELECT p[1] AS recordid,
           CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(p[2], '%Y-%m-%d') AS DATE) END AS reimbursetime,
           CAST(round(CAST(p[3] AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS recost
    FROM (SELECT string_split(line, chr(9)) AS p FROM payment_lines)
),
staged_allrecost AS (
    SELECT recordid, CAST(sum(recost) AS DECIMAL(28,2)) AS allrecost FROM staged_payment GROUP BY recordid
),
staged_paid AS (
    SELECT v.*, a.allrecost FROM staged_visit v JOIN staged_allrecost a ON v.recordid = a.recordid
)
SELECT hospitalid, count(*) AS hcount, CAST(sum(allcost) AS DECIMAL(28,2)) AS hcost,
           CAST(sum(allrecost) AS DECIMAL(28,2)) AS hreimburse, CAST(sum(isrecovery) AS BIGINT) AS hrecovery,
           CAST(sum(endtime - starttime + 1) AS BIGINT) AS hday
    FROM staged_paid WHERE flag = 1 GROUP BY hospitalid
