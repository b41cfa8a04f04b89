WITH seen AS (
  SELECT upper(trim(VIN, ' ')) AS VIN, CRASH_ID, UNIT_NBR FROM vehicle_ids
), usable AS (
  SELECT DISTINCT * FROM seen
  WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}') AND VIN <> repeat(VIN[1], 17)
), per_crash AS (
  SELECT s.VIN, s.CRASH_ID, c.CRASH_TS,
         max(TRY_CAST(nullif(regexp_extract(u.VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER)) AS damage_level
  FROM usable s JOIN crashes c USING (CRASH_ID)
  LEFT JOIN units u ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER w AS crash_number, count(*) OVER (PARTITION BY VIN) AS n,
         CAST(CRASH_TS AS DATE) - lag(CAST(CRASH_TS AS DATE)) OVER w AS days_since_previous
  FROM per_crash
  WINDOW w AS (PARTITION BY VIN ORDER BY CRASH_TS NULLS LAST, CRASH_ID)
)
SELECT VIN, CRASH_ID, crash_number, CRASH_TS, days_since_previous, damage_level
FROM numbered WHERE n > 1
