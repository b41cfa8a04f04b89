WITH raw AS (
  SELECT 'units.VEH_MAKE_ID' AS column_name, VEH_MAKE_ID AS raw FROM units
  UNION ALL SELECT 'units.VEH_BODY_STYL_ID', VEH_BODY_STYL_ID FROM units
  UNION ALL SELECT 'units.VEH_HNR_FL', VEH_HNR_FL FROM units
  UNION ALL SELECT 'primary_person.PRSN_GNDR_ID', PRSN_GNDR_ID FROM primary_person
  UNION ALL SELECT 'primary_person.PRSN_ETHNICITY_ID', PRSN_ETHNICITY_ID FROM primary_person
  UNION ALL SELECT 'primary_person.DRVR_LIC_TYPE_ID', DRVR_LIC_TYPE_ID FROM primary_person
  UNION ALL SELECT 'charges.CHARGE', CHARGE FROM charges
), n AS (
  SELECT column_name, raw,
         upper(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_value
  FROM raw WHERE raw IS NOT NULL
)
SELECT column_name, normalized_value,
       CAST(count(DISTINCT raw) AS BIGINT) AS raw_variants, CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY column_name, normalized_value
HAVING count(DISTINCT raw) >= 2
