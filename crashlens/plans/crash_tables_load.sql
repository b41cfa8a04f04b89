SELECT 'Charges' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM charges
UNION ALL
SELECT 'Damages' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM damages
UNION ALL
SELECT 'Endorse' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM endorse
UNION ALL
SELECT 'Primary_Person' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM primary_person
UNION ALL
SELECT 'Units' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM units
UNION ALL
SELECT 'Restrict' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM restrictions
