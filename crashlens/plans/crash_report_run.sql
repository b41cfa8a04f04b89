-- Rows of each of the ten analyses, in report order.
SELECT 1 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT CRASH_ID, PRSN_GNDR_ID, DEATH_CNT
  FROM primary_person
  WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
)
UNION ALL
SELECT 2 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT CRASH_ID, VEH_BODY_STYL_ID
  FROM units
  WHERE strpos(VEH_BODY_STYL_ID, 'MOTORCYCLE') > 0
)
UNION ALL
SELECT 3 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS CRASH_COUNT
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
    AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
  GROUP BY u.VEH_MAKE_ID
  ORDER BY CRASH_COUNT DESC, u.VEH_MAKE_ID ASC NULLS LAST
  LIMIT 5
)
UNION ALL
SELECT 4 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT u.CRASH_ID, u.VEH_HNR_FL, p.DRVR_LIC_TYPE_ID
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_HNR_FL = 'Y'
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
)
UNION ALL
SELECT 5 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS FEMALE_CRASH_COUNT
  FROM primary_person
  WHERE PRSN_GNDR_ID = 'FEMALE'
  GROUP BY DRVR_LIC_STATE_ID
  ORDER BY FEMALE_CRASH_COUNT DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
)
UNION ALL
SELECT 6 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
  FROM units
  WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
  GROUP BY VEH_MAKE_ID
  ORDER BY TOTAL_CASUALTIES_COUNT DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
  LIMIT 3 OFFSET 2
)
UNION ALL
SELECT 7 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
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
)
UNION ALL
SELECT 8 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS crash_count
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.DRVR_ZIP IS NOT NULL
    AND (coalesce(strpos(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') > 0, false)
         OR coalesce(strpos(u.CONTRIB_FACTR_2_ID, 'ALCOHOL') > 0, false))
  GROUP BY p.DRVR_ZIP
  ORDER BY crash_count DESC, p.DRVR_ZIP ASC NULLS LAST
  LIMIT 5
)
UNION ALL
SELECT 9 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  SELECT DISTINCT d.CRASH_ID
  FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
  WHERE d.DAMAGED_PROPERTY = 'NONE'
    AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
    AND (coalesce(u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
                  AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'), false)
         OR coalesce(u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
                  AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'), false))
)
UNION ALL
SELECT 10 AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM (
  WITH states AS (
    SELECT VEH_LIC_STATE_ID FROM units
    WHERE NOT coalesce(regexp_full_match(regexp_replace(VEH_LIC_STATE_ID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                       AND TRY_CAST(regexp_replace(VEH_LIC_STATE_ID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL, false)
    GROUP BY VEH_LIC_STATE_ID
    ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST
    LIMIT 25
  ), colours AS (
    SELECT VEH_COLOR_ID FROM units
    WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
    GROUP BY VEH_COLOR_ID
    ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST
    LIMIT 10
  )
  SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS violation_count
  FROM charges c
  JOIN primary_person p ON c.CRASH_ID = p.CRASH_ID
  JOIN units u ON c.CRASH_ID = u.CRASH_ID
  WHERE strpos(c.CHARGE, 'SPEED') > 0
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states WHERE VEH_LIC_STATE_ID IS NOT NULL)
  GROUP BY u.VEH_MAKE_ID
  ORDER BY violation_count DESC, u.VEH_MAKE_ID ASC NULLS LAST
  LIMIT 5
)
