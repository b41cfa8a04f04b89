SELECT 'units' AS table_name, 'UNIT_DESC_ID' AS column_name,
  CAST(count(*) FILTER (WHERE UNIT_DESC_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE UNIT_DESC_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE UNIT_DESC_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(UNIT_DESC_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE UNIT_DESC_ID <> upper(UNIT_DESC_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_BODY_STYL_ID' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_BODY_STYL_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_BODY_STYL_ID <> upper(VEH_BODY_STYL_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_MAKE_ID' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_MAKE_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_MAKE_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_MAKE_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_MAKE_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_MAKE_ID <> upper(VEH_MAKE_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_COLOR_ID' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_COLOR_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_COLOR_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_COLOR_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_COLOR_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_COLOR_ID <> upper(VEH_COLOR_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_LIC_STATE_ID' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_LIC_STATE_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_LIC_STATE_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_LIC_STATE_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_LIC_STATE_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_LIC_STATE_ID <> upper(VEH_LIC_STATE_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_HNR_FL' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_HNR_FL IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_HNR_FL, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_HNR_FL <> upper(VEH_HNR_FL)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'FIN_RESP_TYPE_ID' AS column_name,
  CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(FIN_RESP_TYPE_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID <> upper(FIN_RESP_TYPE_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'CONTRIB_FACTR_1_ID' AS column_name,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_1_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_1_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_1_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(CONTRIB_FACTR_1_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_1_ID <> upper(CONTRIB_FACTR_1_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'CONTRIB_FACTR_2_ID' AS column_name,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_2_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_2_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_2_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(CONTRIB_FACTR_2_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE CONTRIB_FACTR_2_ID <> upper(CONTRIB_FACTR_2_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_DMAG_SCL_1_ID' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_1_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_1_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_1_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_DMAG_SCL_1_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_1_ID <> upper(VEH_DMAG_SCL_1_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'units' AS table_name, 'VEH_DMAG_SCL_2_ID' AS column_name,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_2_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_2_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_2_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(VEH_DMAG_SCL_2_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE VEH_DMAG_SCL_2_ID <> upper(VEH_DMAG_SCL_2_ID)) AS BIGINT) AS not_upper_count
FROM units
UNION ALL
SELECT 'primary_person' AS table_name, 'PRSN_TYPE_ID' AS column_name,
  CAST(count(*) FILTER (WHERE PRSN_TYPE_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE PRSN_TYPE_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE PRSN_TYPE_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(PRSN_TYPE_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE PRSN_TYPE_ID <> upper(PRSN_TYPE_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'PRSN_GNDR_ID' AS column_name,
  CAST(count(*) FILTER (WHERE PRSN_GNDR_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE PRSN_GNDR_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE PRSN_GNDR_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(PRSN_GNDR_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE PRSN_GNDR_ID <> upper(PRSN_GNDR_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'PRSN_ETHNICITY_ID' AS column_name,
  CAST(count(*) FILTER (WHERE PRSN_ETHNICITY_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE PRSN_ETHNICITY_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE PRSN_ETHNICITY_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(PRSN_ETHNICITY_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE PRSN_ETHNICITY_ID <> upper(PRSN_ETHNICITY_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'PRSN_INJRY_SEV_ID' AS column_name,
  CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(PRSN_INJRY_SEV_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID <> upper(PRSN_INJRY_SEV_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'PRSN_AIRBAG_ID' AS column_name,
  CAST(count(*) FILTER (WHERE PRSN_AIRBAG_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE PRSN_AIRBAG_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE PRSN_AIRBAG_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(PRSN_AIRBAG_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE PRSN_AIRBAG_ID <> upper(PRSN_AIRBAG_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'DRVR_LIC_TYPE_ID' AS column_name,
  CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(DRVR_LIC_TYPE_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE DRVR_LIC_TYPE_ID <> upper(DRVR_LIC_TYPE_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'DRVR_LIC_STATE_ID' AS column_name,
  CAST(count(*) FILTER (WHERE DRVR_LIC_STATE_ID IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE DRVR_LIC_STATE_ID = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE DRVR_LIC_STATE_ID = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(DRVR_LIC_STATE_ID, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE DRVR_LIC_STATE_ID <> upper(DRVR_LIC_STATE_ID)) AS BIGINT) AS not_upper_count
FROM primary_person
UNION ALL
SELECT 'primary_person' AS table_name, 'DRVR_ZIP' AS column_name,
  CAST(count(*) FILTER (WHERE DRVR_ZIP IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE DRVR_ZIP = 'NA') AS BIGINT) AS na_count,
  CAST(count(*) FILTER (WHERE DRVR_ZIP = 'UNKNOWN') AS BIGINT) AS unknown_count,
  CAST(count(*) FILTER (WHERE regexp_matches(DRVR_ZIP, '^\s|\s$')) AS BIGINT) AS padded_count,
  CAST(count(*) FILTER (WHERE DRVR_ZIP <> upper(DRVR_ZIP)) AS BIGINT) AS not_upper_count
FROM primary_person
