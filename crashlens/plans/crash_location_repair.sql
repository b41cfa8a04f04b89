WITH k AS (
  SELECT * FROM crashes
  WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
),
a AS (SELECT CNTY_ID, CITY_ID, avg(LATITUDE) AS lat, avg(LONGITUDE) AS lon FROM k GROUP BY 1, 2),
b AS (SELECT CNTY_ID, avg(LATITUDE) AS lat, avg(LONGITUDE) AS lon FROM k GROUP BY 1)
SELECT CRASH_ID, LATITUDE AS latitude, LONGITUDE AS longitude, 'REPORTED' AS location_source FROM k
UNION ALL
SELECT c.CRASH_ID, coalesce(a.lat, b.lat), coalesce(a.lon, b.lon),
       CASE WHEN a.lat IS NOT NULL THEN 'CITY' WHEN b.lat IS NOT NULL THEN 'COUNTY' ELSE 'NONE' END
FROM crashes c
LEFT JOIN a ON c.CNTY_ID = a.CNTY_ID AND c.CITY_ID = a.CITY_ID
LEFT JOIN b ON c.CNTY_ID = b.CNTY_ID
WHERE c.LATITUDE IS NULL OR c.LONGITUDE IS NULL OR (c.LATITUDE = 0 AND c.LONGITUDE = 0)
