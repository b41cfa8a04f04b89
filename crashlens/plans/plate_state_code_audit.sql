SELECT VEH_LIC_STATE_ID,
       coalesce(regexp_full_match(regexp_replace(VEH_LIC_STATE_ID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                AND TRY_CAST(regexp_replace(VEH_LIC_STATE_ID, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL, false) AS is_numeric,
       CAST(count(*) AS BIGINT) AS rows
FROM units GROUP BY VEH_LIC_STATE_ID
