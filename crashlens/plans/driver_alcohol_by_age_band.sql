WITH cp AS (
  SELECT * FROM primary_person
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
                             ORDER BY LOAD_TS DESC, PRSN_TYPE_ID DESC NULLS LAST, PRSN_AGE DESC NULLS LAST) = 1
), cu AS (
  SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR
                             ORDER BY LOAD_TS DESC, CONTRIB_FACTR_1_ID DESC NULLS LAST, CONTRIB_FACTR_2_ID DESC NULLS LAST) = 1
), d AS (
  SELECT cp.PRSN_AGE,
         coalesce(strpos(upper(cu.CONTRIB_FACTR_1_ID), 'ALCOHOL') > 0 OR strpos(upper(cu.CONTRIB_FACTR_1_ID), 'DRINKING') > 0
               OR strpos(upper(cu.CONTRIB_FACTR_2_ID), 'ALCOHOL') > 0 OR strpos(upper(cu.CONTRIB_FACTR_2_ID), 'DRINKING') > 0,
                  false) AS alc
  FROM cp LEFT JOIN cu ON cp.CRASH_ID = cu.CRASH_ID AND cp.UNIT_NBR = cu.UNIT_NBR
  WHERE starts_with(cp.PRSN_TYPE_ID, 'DRIVER')
)
SELECT CASE
         WHEN PRSN_AGE IS NULL OR PRSN_AGE < 0 OR PRSN_AGE > 120 THEN 'UNKNOWN'
         WHEN PRSN_AGE <= 15 THEN '0-15'
         WHEN PRSN_AGE <= 24 THEN '16-24'
         WHEN PRSN_AGE <= 44 THEN '25-44'
         WHEN PRSN_AGE <= 64 THEN '45-64'
         ELSE '65+' END AS age_band,
       CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE alc) AS BIGINT) AS alcohol_drivers,
       count(*) FILTER (WHERE alc) / count(*) AS alcohol_share
FROM d GROUP BY 1
