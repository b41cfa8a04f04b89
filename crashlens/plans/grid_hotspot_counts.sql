SELECT CAST(floor(LATITUDE * 100) AS INTEGER) AS cell_lat, CAST(floor(LONGITUDE * 100) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS crashes
FROM crashes
WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)
GROUP BY 1, 2
ORDER BY crashes DESC, cell_lat ASC, cell_lon ASC
LIMIT 100
