WITH cu AS (SELECT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, VEH_DMAG_SCL_1_ID DESC NULLS LAST) = 1)
SELECT TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) AS damage_level,
       CAST(count(*) AS BIGINT) AS units
FROM cu GROUP BY 1
