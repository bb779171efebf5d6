-- Distinct values (NULL counted) of the first three simple columns.
SELECT 'pk' AS column_name, count(*) AS distinct_count FROM (SELECT DISTINCT pk FROM insert_log)
UNION ALL SELECT 'timestamp', count(*) FROM (SELECT DISTINCT "timestamp" FROM insert_log)
UNION ALL SELECT 'partition_id', count(*) FROM (SELECT DISTINCT partition_id FROM insert_log)
