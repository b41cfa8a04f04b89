WITH v AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, LOAD_TS,
         CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE < 0 OR PRSN_AGE > 120 THEN 'UNKNOWN'
              WHEN PRSN_AGE <= 15 THEN '0-15' WHEN PRSN_AGE <= 24 THEN '16-24'
              WHEN PRSN_AGE <= 44 THEN '25-44' WHEN PRSN_AGE <= 64 THEN '45-64' ELSE '65+' END AS age_band,
         upper(regexp_replace(PRSN_GNDR_ID, '^\s+|\s+$', '', 'g')) AS gender,
         upper(regexp_replace(PRSN_ETHNICITY_ID, '^\s+|\s+$', '', 'g')) AS ethnicity,
         CASE WHEN regexp_matches(DRVR_ZIP, '^[0-9]{5}') THEN left(DRVR_ZIP, 3) END AS zip3,
         upper(regexp_replace(PRSN_INJRY_SEV_ID, '^\s+|\s+$', '', 'g')) AS severity
  FROM primary_person
), p AS (
  SELECT age_band, gender, ethnicity, zip3, severity FROM v
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC,
    age_band NULLS LAST, gender NULLS LAST, ethnicity NULLS LAST, zip3 NULLS LAST, severity NULLS LAST) = 1
)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY age_band, gender, ethnicity, zip3) >= 5
