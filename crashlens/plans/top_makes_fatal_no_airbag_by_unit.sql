SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS unit_count
FROM units u
WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
  AND EXISTS (SELECT 1 FROM primary_person p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.PRSN_INJRY_SEV_ID = 'KILLED'
                AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
GROUP BY VEH_MAKE_ID
ORDER BY unit_count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
