SELECT 'units' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS BIGINT) AS orphan_rows
FROM units
UNION ALL
SELECT 'primary_person' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS BIGINT) AS orphan_rows
FROM primary_person
UNION ALL
SELECT 'charges' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS BIGINT) AS orphan_rows
FROM charges
UNION ALL
SELECT 'damages' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS BIGINT) AS orphan_rows
FROM damages
UNION ALL
SELECT 'endorse' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS BIGINT) AS orphan_rows
FROM endorse
UNION ALL
SELECT 'restrictions' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NULL) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS BIGINT) AS orphan_rows
FROM restrictions
