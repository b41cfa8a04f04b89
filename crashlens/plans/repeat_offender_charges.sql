WITH p AS (SELECT DISTINCT PERSON_ID, CRASH_ID, CITATION_NBR FROM citations WHERE PERSON_ID IS NOT NULL),
c AS (
  SELECT p.PERSON_ID, d.CRASH_ID, d.CHARGE, upper(regexp_replace(d.CHARGE, '^\s+|\s+$', '', 'g')) AS t
  FROM (SELECT DISTINCT * FROM charges) d
  JOIN p ON d.CRASH_ID = p.CRASH_ID AND d.CITATION_NBR = p.CITATION_NBR
),
n AS (SELECT PERSON_ID, count(DISTINCT CRASH_ID) AS person_crashes FROM c GROUP BY 1 HAVING count(DISTINCT CRASH_ID) > 1)
SELECT c.PERSON_ID,
       CASE
         WHEN CHARGE IS NULL OR t = '' THEN 'MISSING'
         WHEN strpos(t, 'SPEED') > 0 THEN 'SPEED'
         WHEN strpos(t, 'INTOXICATED') > 0 OR t = 'DWI' THEN 'ALCOHOL'
         WHEN strpos(t, 'LICENSE') > 0 THEN 'LICENSE'
         WHEN strpos(t, 'INSURANCE') > 0 OR strpos(t, 'FINANCIAL') > 0 THEN 'INSURANCE'
         ELSE 'OTHER' END AS category,
       CAST(count(*) AS BIGINT) AS charges, CAST(any_value(person_crashes) AS BIGINT) AS person_crashes
FROM c JOIN n USING (PERSON_ID) GROUP BY 1, 2
