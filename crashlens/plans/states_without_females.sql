SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person p
WHERE NOT EXISTS (SELECT 1 FROM primary_person f
                  WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY crash_count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
