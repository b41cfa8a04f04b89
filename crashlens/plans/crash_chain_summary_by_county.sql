WITH RECURSIVE p AS (
  SELECT CRASH_ID AS id, CNTY_ID, epoch_us(CRASH_TS) AS t, LATITUDE AS lat, LONGITUDE AS lon
  FROM crashes
  WHERE CNTY_ID IS NOT NULL AND CRASH_TS IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
    AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
), e AS (
  SELECT a.id AS s, b.id AS d FROM p a JOIN p b
    ON a.CNTY_ID = b.CNTY_ID AND a.id <> b.id
   AND abs(a.t - b.t) <= 1800000000 AND abs(a.lat - b.lat) <= 0.01 AND abs(a.lon - b.lon) <= 0.01
), reach(s, d) AS (
  SELECT s, d FROM e
  UNION
  SELECT r.s, e.d FROM reach r JOIN e ON r.d = e.s
), g AS (
  SELECT s AS CRASH_ID, least(s, min(d)) AS group_id FROM reach GROUP BY s
),
sg AS (
  SELECT CRASH_ID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
)
SELECT c.CNTY_ID, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(sg.group_id) AS BIGINT) AS chained_crashes,
       CAST(count(DISTINCT sg.group_id) AS BIGINT) AS chains,
       CAST(coalesce(max(sg.group_size), 0) AS BIGINT) AS largest_chain,
       count(sg.group_id) / count(*) AS chained_share
FROM crashes c LEFT JOIN sg ON c.CRASH_ID = sg.CRASH_ID
WHERE c.CNTY_ID IS NOT NULL
GROUP BY c.CNTY_ID
