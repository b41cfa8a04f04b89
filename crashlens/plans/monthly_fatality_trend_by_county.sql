WITH cp AS (
  SELECT * FROM primary_person
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
                             ORDER BY LOAD_TS DESC, PRSN_INJRY_SEV_ID DESC NULLS LAST) = 1
), k AS (
  SELECT CRASH_ID, count(*) AS n FROM cp WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1
), m AS (
  SELECT c.CNTY_ID, CAST(date_trunc('month', c.CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS crash_month,
         count(*) AS crashes, coalesce(sum(k.n), 0) AS killed
  FROM crashes c LEFT JOIN k ON c.CRASH_ID = k.CRASH_ID
  WHERE c.CNTY_ID IS NOT NULL AND c.CRASH_TS IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.CNTY_ID, a.crash_month, CAST(a.crashes AS BIGINT) AS crashes, CAST(a.killed AS BIGINT) AS killed,
       CAST((SELECT sum(b.killed) FROM m b
             WHERE b.CNTY_ID = a.CNTY_ID AND b.crash_month <= a.crash_month
               AND b.crash_month > a.crash_month - INTERVAL 12 MONTH) AS BIGINT) AS killed_trailing_12m
FROM m a
