SELECT CRASH_ID, CRASH_TS, CNTY_ID FROM crashes
WHERE NARRATIVE IS NOT NULL
  AND list_contains(regexp_extract_all(upper(NARRATIVE), '[\pL\p{Nd}]+'), 'FLED')
