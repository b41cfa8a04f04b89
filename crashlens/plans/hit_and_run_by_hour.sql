WITH h AS (
  SELECT DISTINCT CRASH_ID FROM units
  WHERE upper(regexp_replace(VEH_HNR_FL, '^\s+|\s+$', '', 'g')) = 'Y'
)
SELECT CAST(hour(c.CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(h.CRASH_ID) AS BIGINT) AS hit_and_run_crashes
FROM crashes c LEFT JOIN h ON c.CRASH_ID = h.CRASH_ID
WHERE c.CRASH_TS IS NOT NULL
GROUP BY 1
