WITH m AS (
  SELECT CRASH_ID, CAST(min(date_trunc('month', CRASH_TS AT TIME ZONE 'UTC')) AS DATE) AS crash_month FROM crashes WHERE CRASH_ID IS NOT NULL GROUP BY 1
), t AS (
  SELECT 'crashes' AS table_name, CRASH_ID FROM crashes
  UNION ALL SELECT 'units' AS table_name, CRASH_ID FROM units
  UNION ALL SELECT 'primary_person' AS table_name, CRASH_ID FROM primary_person
  UNION ALL SELECT 'charges' AS table_name, CRASH_ID FROM charges
  UNION ALL SELECT 'damages' AS table_name, CRASH_ID FROM damages
  UNION ALL SELECT 'endorse' AS table_name, CRASH_ID FROM endorse
  UNION ALL SELECT 'restrictions' AS table_name, CRASH_ID FROM restrictions
)
SELECT table_name, crash_month, CAST(count(*) AS BIGINT) AS row_count
FROM t LEFT JOIN m ON t.CRASH_ID = m.CRASH_ID GROUP BY 1, 2
