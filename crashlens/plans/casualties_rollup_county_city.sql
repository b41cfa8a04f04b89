WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1),
j AS (SELECT cu.*, c.CNTY_ID, c.CITY_ID FROM cu JOIN crashes c ON cu.CRASH_ID = c.CRASH_ID)
SELECT CNTY_ID, CITY_ID, CAST(grouping(CNTY_ID) + grouping(CITY_ID) AS INTEGER) AS grouping_level,
       CAST(sum(CASE WHEN DEATH_CNT >= 0 THEN DEATH_CNT END) AS BIGINT) AS deaths,
       CAST(sum(CASE WHEN TOT_INJRY_CNT >= 0 THEN TOT_INJRY_CNT END) AS BIGINT) AS injuries
FROM j GROUP BY ROLLUP (CNTY_ID, CITY_ID)
