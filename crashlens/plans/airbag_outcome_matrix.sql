WITH cp AS (SELECT * FROM primary_person QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC, PRSN_TYPE_ID DESC NULLS LAST, PRSN_AIRBAG_ID DESC NULLS LAST, PRSN_INJRY_SEV_ID DESC NULLS LAST) = 1),
d AS (
  SELECT upper(regexp_replace(PRSN_AIRBAG_ID, '^\s+|\s+$', '', 'g')) AS airbag, PRSN_INJRY_SEV_ID AS severity
  FROM cp WHERE starts_with(PRSN_TYPE_ID, 'DRIVER')
), g AS (
  SELECT airbag, severity, CAST(count(*) AS BIGINT) AS drivers FROM d GROUP BY 1, 2
)
SELECT airbag, severity, drivers,
       sum(CASE WHEN severity = 'KILLED' THEN drivers ELSE 0 END) OVER (PARTITION BY airbag)
         / sum(drivers) OVER (PARTITION BY airbag) AS killed_share_of_airbag
FROM g
