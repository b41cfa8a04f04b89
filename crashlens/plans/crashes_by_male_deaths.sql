SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS male_deaths
FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID
HAVING sum(DEATH_CNT) > 2
