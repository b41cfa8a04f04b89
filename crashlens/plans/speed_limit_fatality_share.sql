WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, DEATH_CNT DESC NULLS LAST) = 1),
f AS (SELECT CRASH_ID, bool_or(coalesce(DEATH_CNT > 0, false)) AS fatal FROM cu GROUP BY 1),
c AS (SELECT c.CRASH_ID, CASE WHEN CRASH_SPEED_LIMIT > 0 THEN CRASH_SPEED_LIMIT END AS speed_limit,
             coalesce(f.fatal, false) AS fatal
      FROM crashes c LEFT JOIN f ON c.CRASH_ID = f.CRASH_ID)
SELECT CAST(speed_limit AS INTEGER) AS speed_limit, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE fatal) AS BIGINT) AS fatal_crashes,
       count(*) FILTER (WHERE fatal) / count(*) AS fatal_share
FROM c GROUP BY 1
