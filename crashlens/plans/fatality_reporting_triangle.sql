WITH c AS (SELECT DISTINCT CRASH_ID, CAST(date_trunc('month', CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS crash_month FROM crashes WHERE CRASH_TS IS NOT NULL),
l AS (SELECT max(CAST(date_trunc('month', LOAD_TS AT TIME ZONE 'UTC') AS DATE)) AS last_month FROM units),
g AS (
  SELECT crash_month, CAST(unnest(generate_series(crash_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS as_of_month
  FROM (SELECT DISTINCT crash_month FROM c), l
),
k AS (
  SELECT g.crash_month, g.as_of_month, greatest(coalesce(u.DEATH_CNT, 0), 0) AS deaths
  FROM g JOIN c USING (crash_month) JOIN units u ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR IS NOT NULL
    AND CAST(date_trunc('month', u.LOAD_TS AT TIME ZONE 'UTC') AS DATE) <= g.as_of_month
  QUALIFY row_number() OVER (PARTITION BY g.crash_month, g.as_of_month, u.CRASH_ID, u.UNIT_NBR
                             ORDER BY u.LOAD_TS DESC, u.DEATH_CNT DESC NULLS LAST) = 1
)
SELECT g.crash_month, g.as_of_month, CAST(coalesce(sum(k.deaths), 0) AS BIGINT) AS deaths
FROM g LEFT JOIN k USING (crash_month, as_of_month) GROUP BY 1, 2
