WITH cp AS (SELECT * FROM primary_person QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC, PRSN_AGE DESC NULLS LAST, PRSN_INJRY_SEV_ID DESC NULLS LAST) = 1)
SELECT CASE
         WHEN PRSN_AGE IS NULL OR PRSN_AGE < 0 OR PRSN_AGE > 120 THEN 'UNKNOWN'
         WHEN PRSN_AGE <= 15 THEN '0-15'
         WHEN PRSN_AGE <= 24 THEN '16-24'
         WHEN PRSN_AGE <= 44 THEN '25-44'
         WHEN PRSN_AGE <= 64 THEN '45-64'
         ELSE '65+' END AS age_band,
       PRSN_INJRY_SEV_ID AS severity,
       CAST(count(*) AS BIGINT) AS persons
FROM cp GROUP BY 1, 2
