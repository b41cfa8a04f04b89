SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS crash_count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (coalesce(strpos(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') > 0, false)
       OR coalesce(strpos(u.CONTRIB_FACTR_2_ID, 'ALCOHOL') > 0, false))
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC NULLS LAST
LIMIT 5
