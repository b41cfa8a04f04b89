SELECT * FROM (
  SELECT *,
    CASE
      WHEN NOT coalesce(CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
                        AND UNIT_NBR >= 1 AND PRSN_NBR >= 1, false) THEN 'P1'
      WHEN NOT coalesce(PRSN_AGE IS NULL OR (PRSN_AGE >= 0 AND PRSN_AGE <= 120), false) THEN 'P2'
      WHEN NOT coalesce(DEATH_CNT IS NULL OR DEATH_CNT IN (0, 1), false) THEN 'P3'
      WHEN NOT coalesce(DEATH_CNT IS NULL OR DEATH_CNT <> 1 OR coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false), false) THEN 'P4'
    END AS reject_reason
  FROM primary_person
) WHERE reject_reason IS NOT NULL
