WITH lv AS (
  SELECT CRASH_ID, FIN_RESP_TYPE_ID,
         TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) AS l1,
         TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) AS l2
  FROM units
)
SELECT DISTINCT CRASH_ID FROM lv
WHERE CRASH_ID IS NOT NULL
  AND FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND (coalesce(l1 > 4, false) OR coalesce(l2 > 4, false))
  AND NOT EXISTS (SELECT 1 FROM damages d
                  WHERE d.CRASH_ID = lv.CRASH_ID AND d.DAMAGED_PROPERTY IS NOT NULL
                    AND d.DAMAGED_PROPERTY <> 'NONE')
