WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_MAKE_ID DESC NULLS LAST, FIN_RESP_TYPE_ID DESC NULLS LAST) = 1)
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NULL OR FIN_RESP_TYPE_ID = 'NA') AS BIGINT) AS uninsured_units,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NULL OR FIN_RESP_TYPE_ID = 'NA') / count(*) AS uninsured_share
FROM cu WHERE VEH_MAKE_ID IS NOT NULL GROUP BY 1
