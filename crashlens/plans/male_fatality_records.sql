SELECT CRASH_ID, PRSN_GNDR_ID, DEATH_CNT
FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
