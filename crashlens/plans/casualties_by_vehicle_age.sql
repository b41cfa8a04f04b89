WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_MOD_YEAR DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1),
j AS (
  SELECT cu.*, year(c.CRASH_TS AT TIME ZONE 'UTC') AS yr
  FROM cu LEFT JOIN crashes c ON cu.CRASH_ID = c.CRASH_ID
)
SELECT CASE
         WHEN yr IS NULL OR VEH_MOD_YEAR IS NULL OR VEH_MOD_YEAR < 1950 OR VEH_MOD_YEAR > yr + 1 THEN 'UNKNOWN'
         WHEN yr - VEH_MOD_YEAR < 5 THEN '0-4'
         WHEN yr - VEH_MOD_YEAR < 10 THEN '5-9'
         WHEN yr - VEH_MOD_YEAR < 15 THEN '10-14'
         WHEN yr - VEH_MOD_YEAR < 20 THEN '15-19'
         ELSE '20+' END AS age_band,
       CAST(count(*) AS BIGINT) AS units,
       CAST(sum(CASE WHEN TOT_INJRY_CNT >= 0 THEN TOT_INJRY_CNT END) AS BIGINT) AS injuries,
       CAST(sum(DEATH_CNT) AS BIGINT) AS deaths
FROM j GROUP BY 1
