WITH c AS (
  SELECT CNTY_ID, year(CRASH_TS AT TIME ZONE 'UTC') AS yr FROM crashes
  WHERE CNTY_ID IS NOT NULL AND CRASH_TS IS NOT NULL
), g AS (
  SELECT CNTY_ID, count(*) FILTER (WHERE yr = 2023) AS a, count(*) FILTER (WHERE yr = 2024) AS b
  FROM c WHERE yr IN (2023, 2024) GROUP BY 1
)
SELECT CNTY_ID, CAST(a AS BIGINT) AS crashes_2023, CAST(b AS BIGINT) AS crashes_2024,
       CASE WHEN a <> 0 THEN 100.0 * (b - a) / a END AS change_pct
FROM g
