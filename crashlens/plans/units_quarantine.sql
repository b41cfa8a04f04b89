SELECT * FROM (
  SELECT *,
    CASE
      WHEN NOT coalesce(CRASH_ID IS NOT NULL, false) THEN 'R1'
      WHEN NOT coalesce(UNIT_NBR IS NOT NULL AND UNIT_NBR >= 1, false) THEN 'R2'
      WHEN NOT coalesce(TOT_INJRY_CNT IS NULL OR TOT_INJRY_CNT >= 0, false) THEN 'R3'
      WHEN NOT coalesce(DEATH_CNT IS NULL OR DEATH_CNT >= 0, false) THEN 'R4'
      WHEN NOT coalesce(VEH_MOD_YEAR IS NULL OR (VEH_MOD_YEAR > 1900 AND VEH_MOD_YEAR <= 2026), false) THEN 'R5'
    END AS reject_reason
  FROM units
) WHERE reject_reason IS NOT NULL
