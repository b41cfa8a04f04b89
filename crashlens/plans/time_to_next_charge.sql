WITH dates AS (
  SELECT DISTINCT p.PERSON_ID, CAST(c.CRASH_TS AS DATE) AS day
  FROM charges h
  JOIN citations p ON p.CRASH_ID = h.CRASH_ID AND p.CITATION_NBR = h.CITATION_NBR
  JOIN crashes c ON c.CRASH_ID = h.CRASH_ID
  WHERE p.PERSON_ID IS NOT NULL AND c.CRASH_TS IS NOT NULL
), spans AS (
  SELECT day, lead(day) OVER w AS next, row_number() OVER w AS n
  FROM dates WINDOW w AS (PARTITION BY PERSON_ID ORDER BY day)
), followed AS (
  SELECT coalesce(next, (SELECT max(CAST(CRASH_TS AS DATE)) FROM crashes)) - day AS days, next IS NOT NULL AS again
  FROM spans WHERE n = 1
), steps AS (
  SELECT days, (SELECT count(*) FROM followed g WHERE g.days >= f.days) AS at_risk, count(*) AS charged_again
  FROM followed f WHERE again GROUP BY days
)
SELECT days, at_risk, charged_again,
       product(1 - charged_again / at_risk) OVER (ORDER BY days) AS share_not_charged
FROM steps
