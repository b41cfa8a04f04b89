SELECT DISTINCT d.CRASH_ID
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  AND (coalesce(u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
                AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'), false)
       OR coalesce(u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4'
                AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'), false))
