SELECT p.CRASH_ID, p.UNIT_NBR, CAST(count(*) AS BIGINT) AS person_rows
FROM primary_person p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY p.CRASH_ID, p.UNIT_NBR
