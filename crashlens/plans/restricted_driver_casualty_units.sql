WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1),
r AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID FROM restrictions WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL)
SELECT r.DRVR_LIC_RESTRIC_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE cu.DEATH_CNT > 0 OR cu.TOT_INJRY_CNT > 0) AS BIGINT) AS casualty_units
FROM r JOIN cu ON r.CRASH_ID = cu.CRASH_ID AND r.UNIT_NBR = cu.UNIT_NBR
GROUP BY 1
