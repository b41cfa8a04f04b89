SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
                               ORDER BY LOAD_TS DESC, PRSN_TYPE_ID DESC NULLS LAST, PRSN_GNDR_ID DESC NULLS LAST,
                                        PRSN_AGE DESC NULLS LAST, PRSN_ETHNICITY_ID DESC NULLS LAST,
                                        PRSN_INJRY_SEV_ID DESC NULLS LAST, PRSN_AIRBAG_ID DESC NULLS LAST,
                                        DEATH_CNT DESC NULLS LAST, DRVR_LIC_TYPE_ID DESC NULLS LAST,
                                        DRVR_LIC_STATE_ID DESC NULLS LAST, DRVR_ZIP DESC NULLS LAST) AS rn
  FROM primary_person WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
) WHERE rn = 1
