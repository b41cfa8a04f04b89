WITH cp AS (
  SELECT * FROM primary_person
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
                             ORDER BY LOAD_TS DESC, PRSN_INJRY_SEV_ID DESC NULLS LAST) = 1
), s AS (
  SELECT CRASH_ID,
         bool_or(coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS fatal,
         bool_or(coalesce(PRSN_INJRY_SEV_ID IN ('INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY'), false)) AS inj
  FROM cp GROUP BY 1
)
SELECT c.CNTY_ID, CAST(date_trunc('month', c.CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS crash_month,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE coalesce(s.fatal, false)) AS BIGINT) AS fatal_crashes,
       CAST(count(*) FILTER (WHERE NOT coalesce(s.fatal, false) AND coalesce(s.inj, false)) AS BIGINT) AS injury_crashes
FROM crashes c LEFT JOIN s ON c.CRASH_ID = s.CRASH_ID
WHERE c.CRASH_TS IS NOT NULL
GROUP BY 1, 2
