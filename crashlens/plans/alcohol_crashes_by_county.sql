WITH a AS (
  SELECT DISTINCT CRASH_ID FROM units
  WHERE coalesce(strpos(upper(CONTRIB_FACTR_1_ID), 'ALCOHOL') > 0, false)
     OR coalesce(strpos(upper(CONTRIB_FACTR_2_ID), 'ALCOHOL') > 0, false)
)
SELECT CNTY_ID, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(a.CRASH_ID) AS BIGINT) AS alcohol_crashes,
       count(a.CRASH_ID) / count(*) AS alcohol_share
FROM crashes c LEFT JOIN a ON c.CRASH_ID = a.CRASH_ID
GROUP BY CNTY_ID
