SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
FROM units u
WHERE u.CRASH_ID IS NOT NULL AND u.UNIT_NBR IS NOT NULL AND u.VEH_HNR_FL = 'Y'
  AND EXISTS (SELECT 1 FROM primary_person p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND starts_with(p.PRSN_TYPE_ID, 'DRIVER')
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
