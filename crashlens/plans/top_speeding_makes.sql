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
