WITH cp AS (SELECT * FROM primary_person QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC, PRSN_TYPE_ID DESC NULLS LAST, DRVR_LIC_TYPE_ID DESC NULLS LAST, PRSN_INJRY_SEV_ID DESC NULLS LAST) = 1),
d AS (SELECT * FROM cp WHERE starts_with(PRSN_TYPE_ID, 'DRIVER') AND DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'),
e AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM endorse WHERE DRVR_LIC_ENDORS_ID IS NOT NULL)
SELECT coalesce(e.DRVR_LIC_ENDORS_ID, 'NO RECORD') AS endorsement,
       CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE d.PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed_drivers
FROM d LEFT JOIN e ON d.CRASH_ID = e.CRASH_ID AND d.UNIT_NBR = e.UNIT_NBR
GROUP BY 1
