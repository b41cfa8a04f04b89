WITH d AS (
  SELECT CAST(CRASH_TS AT TIME ZONE 'UTC' AS DATE) AS dt FROM crashes WHERE CRASH_TS IS NOT NULL
), span AS (
  SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM d
), daily AS (
  SELECT s.dt, count(d.dt) AS n FROM span s LEFT JOIN d ON d.dt = s.dt GROUP BY 1
)
SELECT dt AS crash_date, CAST(n AS BIGINT) AS crashes,
       avg(n) OVER (ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM daily
ORDER BY crash_date
