WITH d AS (
  SELECT CNTY_ID, (epoch_us(RPT_RECEIVED_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS h
  FROM crashes WHERE CRASH_TS IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY CNTY_ID ORDER BY h) AS pos, count(*) OVER (PARTITION BY CNTY_ID) AS n FROM d
)
SELECT CNTY_ID, CAST(count(*) AS BIGINT) AS reports,
       max(h) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_delay_hours,
       max(h) AS max_delay_hours,
       CAST(count(*) FILTER (WHERE h > 720) AS BIGINT) AS late_reports
FROM r GROUP BY CNTY_ID
