WITH d AS (
  SELECT CNTY_ID, CAST(CRASH_TS AT TIME ZONE 'UTC' AS DATE) AS dt FROM crashes WHERE CRASH_TS IS NOT NULL
), span AS (
  SELECT date_diff('day', min(dt), max(dt)) + 1 AS n_days FROM d
), daily AS (
  SELECT CNTY_ID, dt, count(*) AS n FROM d WHERE CNTY_ID IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT CNTY_ID, sum(n) / (SELECT n_days FROM span) AS mean_daily, count(*) AS busy_days FROM daily GROUP BY 1
), s AS (
  -- Days without crashes each add mean_daily squared to the squared deviations.
  SELECT daily.CNTY_ID, m.mean_daily,
         sqrt((sum((daily.n - m.mean_daily) * (daily.n - m.mean_daily))
               + ((SELECT n_days FROM span) - m.busy_days) * m.mean_daily * m.mean_daily)
              / (SELECT n_days FROM span)) AS sd_daily
  FROM daily JOIN m ON daily.CNTY_ID = m.CNTY_ID
  GROUP BY daily.CNTY_ID, m.mean_daily, m.busy_days
)
SELECT daily.CNTY_ID, daily.dt AS crash_date, CAST(daily.n AS BIGINT) AS crashes, s.mean_daily, s.sd_daily
FROM daily JOIN s ON daily.CNTY_ID = s.CNTY_ID
WHERE daily.n > s.mean_daily + 3 * s.sd_daily
