SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
FROM units
WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
ORDER BY TOTAL_CASUALTIES_COUNT DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
