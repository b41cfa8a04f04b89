WITH v AS (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID
  FROM units u
  WHERE u.CRASH_ID IS NOT NULL AND u.UNIT_NBR IS NOT NULL
    AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
    AND EXISTS (SELECT 1 FROM primary_person p
                WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                  AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
                  AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
)
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS vehicles
FROM v GROUP BY VEH_MAKE_ID
ORDER BY vehicles DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
