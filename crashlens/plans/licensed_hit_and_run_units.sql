SELECT CRASH_ID, VEH_HNR_FL
FROM units u
WHERE VEH_HNR_FL = 'Y'
  AND EXISTS (SELECT 1 FROM primary_person p
              WHERE p.CRASH_ID = u.CRASH_ID
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
