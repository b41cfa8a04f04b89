WITH used AS (
  SELECT CRASH_ID, unnest(regexp_extract_all(upper(NARRATIVE), '[\pL\p{Nd}]+')) AS word
  FROM crashes WHERE NARRATIVE IS NOT NULL
), sized AS (
  SELECT CRASH_ID, count(*) AS length FROM used GROUP BY CRASH_ID
), totals AS (
  SELECT count(*) AS crashes, avg(length) AS mean_length FROM sized
), hits AS (
  SELECT CRASH_ID, word, count(*) AS uses FROM used WHERE word IN ('DRIVER', 'FLED', 'ALCOHOL') GROUP BY ALL
), rare AS (
  SELECT word, count(*) AS n FROM hits GROUP BY word
), scored AS (
  SELECT CRASH_ID, round(sum(ln(1 + (crashes - n + 0.5) / (n + 0.5)) * 2.2 * uses
                             / (uses + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM hits JOIN rare USING (word) JOIN sized USING (CRASH_ID), totals GROUP BY CRASH_ID
)
SELECT row_number() OVER (ORDER BY score DESC, CRASH_ID) AS position, CRASH_ID, score
FROM scored ORDER BY position LIMIT 100
