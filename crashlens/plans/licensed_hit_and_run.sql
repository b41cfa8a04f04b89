SELECT u.CRASH_ID, u.VEH_HNR_FL, p.DRVR_LIC_TYPE_ID
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y'
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
