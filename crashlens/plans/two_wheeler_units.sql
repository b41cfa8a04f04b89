SELECT CRASH_ID, VEH_BODY_STYL_ID
FROM units
WHERE strpos(VEH_BODY_STYL_ID, 'MOTORCYCLE') > 0
