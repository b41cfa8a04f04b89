WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person) GROUP BY 1),
c AS (
  SELECT coalesce(u.n, 0) AS unit_count, coalesce(p.n, 0) AS persons
  FROM crashes LEFT JOIN u ON crashes.CRASH_ID = u.CRASH_ID LEFT JOIN p ON crashes.CRASH_ID = p.CRASH_ID
)
SELECT CAST(unit_count AS BIGINT) AS unit_count, CAST(count(*) AS BIGINT) AS crashes, avg(persons) AS avg_persons
FROM c GROUP BY 1
