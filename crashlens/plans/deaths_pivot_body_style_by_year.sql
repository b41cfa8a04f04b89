WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_BODY_STYL_ID DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1),
j AS (SELECT cu.*, year(c.CRASH_TS AT TIME ZONE 'UTC') AS yr
      FROM cu JOIN crashes c ON cu.CRASH_ID = c.CRASH_ID WHERE c.CRASH_TS IS NOT NULL)
SELECT VEH_BODY_STYL_ID,
       CAST(coalesce(sum(DEATH_CNT) FILTER (WHERE yr = 2023), 0) AS BIGINT) AS deaths_2023,
       CAST(coalesce(sum(DEATH_CNT) FILTER (WHERE yr = 2024), 0) AS BIGINT) AS deaths_2024
FROM j GROUP BY VEH_BODY_STYL_ID
