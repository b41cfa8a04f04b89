WITH d AS (SELECT DISTINCT * FROM charges),
t AS (SELECT *, upper(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g')) AS c FROM d)
SELECT CASE
         WHEN CHARGE IS NULL OR c = '' THEN 'MISSING'
         WHEN strpos(c, 'SPEED') > 0 THEN 'SPEED'
         WHEN strpos(c, 'INTOXICATED') > 0 OR c = 'DWI' THEN 'ALCOHOL'
         WHEN strpos(c, 'LICENSE') > 0 THEN 'LICENSE'
         WHEN strpos(c, 'INSURANCE') > 0 OR strpos(c, 'FINANCIAL') > 0 THEN 'INSURANCE'
         ELSE 'OTHER' END AS category,
       CAST(count(*) AS BIGINT) AS charges,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM t GROUP BY 1
