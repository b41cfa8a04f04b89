WITH c AS (
  SELECT DISTINCT * FROM charges
  WHERE strpos(upper(CHARGE), 'SPEED') > 0 AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
), m AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units WHERE VEH_MAKE_ID IS NOT NULL
)
SELECT m.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS speeding_charges
FROM c JOIN m ON c.CRASH_ID = m.CRASH_ID AND c.UNIT_NBR = m.UNIT_NBR
GROUP BY m.VEH_MAKE_ID
