WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID IS NOT NULL
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID IS NOT NULL
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY n DESC, PRSN_ETHNICITY_ID ASC) AS rn
  FROM c
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM r WHERE rn = 1
