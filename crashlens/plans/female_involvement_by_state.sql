SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS FEMALE_CRASH_COUNT
FROM primary_person
WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY FEMALE_CRASH_COUNT DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
