WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_BODY_STYL_ID DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1)
SELECT VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       100.0 * coalesce(sum(DEATH_CNT), 0) / count(*) AS deaths_per_100_units
FROM cu WHERE VEH_BODY_STYL_ID IS NOT NULL GROUP BY 1
