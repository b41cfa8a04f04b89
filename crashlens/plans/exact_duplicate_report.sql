SELECT 'crashes' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM crashes) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM crashes)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM crashes) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM crashes)) AS extra_copies
UNION ALL
SELECT 'units' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM units) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM units)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM units) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM units)) AS extra_copies
UNION ALL
SELECT 'primary_person' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM primary_person) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM primary_person)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM primary_person) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM primary_person)) AS extra_copies
UNION ALL
SELECT 'charges' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM charges) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM charges)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM charges) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM charges)) AS extra_copies
UNION ALL
SELECT 'damages' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM damages) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM damages)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM damages) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM damages)) AS extra_copies
UNION ALL
SELECT 'endorse' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM endorse) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM endorse)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM endorse) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM endorse)) AS extra_copies
UNION ALL
SELECT 'restrictions' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM restrictions) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM restrictions)) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM restrictions) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM restrictions)) AS extra_copies
