-- count / mean / sample stddev / min / max of each numeric column, as doubles.
-- Mean and stddev are taken on x - min(x), subtracted as integers, which keeps
-- 18-digit keys exact.
SELECT 'pk' AS column_name, count(pk::DOUBLE) AS count,
       avg(pk - (SELECT min(pk) FROM insert_log)) + (SELECT min(pk) FROM insert_log) AS mean,
       stddev_samp(pk - (SELECT min(pk) FROM insert_log)) AS stddev, min(pk::DOUBLE) AS min, max(pk::DOUBLE) AS max
FROM insert_log
UNION ALL
SELECT 'timestamp' AS column_name, count("timestamp"::DOUBLE) AS count,
       avg("timestamp" - (SELECT min("timestamp") FROM insert_log)) + (SELECT min("timestamp") FROM insert_log) AS mean,
       stddev_samp("timestamp" - (SELECT min("timestamp") FROM insert_log)) AS stddev, min("timestamp"::DOUBLE) AS min, max("timestamp"::DOUBLE) AS max
FROM insert_log
UNION ALL
SELECT 'partition_id' AS column_name, count(partition_id::DOUBLE) AS count,
       avg(partition_id - (SELECT min(partition_id) FROM insert_log)) + (SELECT min(partition_id) FROM insert_log) AS mean,
       stddev_samp(partition_id - (SELECT min(partition_id) FROM insert_log)) AS stddev, min(partition_id::DOUBLE) AS min, max(partition_id::DOUBLE) AS max
FROM insert_log
UNION ALL
SELECT 'segment_id' AS column_name, count(segment_id::DOUBLE) AS count,
       avg(segment_id - (SELECT min(segment_id) FROM insert_log)) + (SELECT min(segment_id) FROM insert_log) AS mean,
       stddev_samp(segment_id - (SELECT min(segment_id) FROM insert_log)) AS stddev, min(segment_id::DOUBLE) AS min, max(segment_id::DOUBLE) AS max
FROM insert_log
UNION ALL
SELECT 'score' AS column_name, count(score) AS count,
       avg(score - (SELECT coalesce(min(CASE WHEN NOT isnan(score) AND NOT isinf(score) THEN score END), 0.0) FROM insert_log)) + (SELECT coalesce(min(CASE WHEN NOT isnan(score) AND NOT isinf(score) THEN score END), 0.0) FROM insert_log) AS mean,
       stddev_samp(score - (SELECT coalesce(min(CASE WHEN NOT isnan(score) AND NOT isinf(score) THEN score END), 0.0) FROM insert_log)) AS stddev, min(score) AS min, max(score) AS max
FROM insert_log
