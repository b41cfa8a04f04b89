WITH t AS (
  SELECT CRASH_ID, unnest(regexp_extract_all(upper(NARRATIVE), '[\pL\p{Nd}]+')) AS term
  FROM crashes WHERE NARRATIVE IS NOT NULL
)
SELECT term, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM t GROUP BY term
ORDER BY occurrences DESC, term ASC
LIMIT 100
