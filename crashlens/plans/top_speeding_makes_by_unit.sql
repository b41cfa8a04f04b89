WITH states AS (
  SELECT u.VEH_LIC_STATE_ID FROM units u JOIN charges c ON u.CRASH_ID = c.CRASH_ID
  WHERE NOT coalesce(regexp_full_match(regexp_replace(u.VEH_LIC_STATE_ID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                     AND TRY_CAST(regexp_replace(u.VEH_LIC_STATE_ID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL, false)
  GROUP BY u.VEH_LIC_STATE_ID
  ORDER BY count(*) DESC, u.VEH_LIC_STATE_ID ASC NULLS LAST
  LIMIT 25
), colours AS (
  SELECT VEH_COLOR_ID FROM units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID
  ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST
  LIMIT 10
)
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS unit_count
FROM units u
WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states WHERE VEH_LIC_STATE_ID IS NOT NULL)
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND strpos(c.CHARGE, 'SPEED') > 0)
  AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID
              AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
GROUP BY VEH_MAKE_ID
ORDER BY unit_count DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
