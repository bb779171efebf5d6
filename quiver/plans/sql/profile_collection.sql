-- Per column of the stored rows: type, counts, leading distinct counts, numeric statistics.
SELECT * FROM (
SELECT 'pk', 'bigint', count(*), count("pk"), (SELECT count(*) FROM (SELECT DISTINCT "pk" FROM insert_log)), avg("pk" - (SELECT min("pk") FROM insert_log)) + (SELECT min("pk") FROM insert_log), stddev_samp("pk" - (SELECT min("pk") FROM insert_log)), min("pk"::DOUBLE), max("pk"::DOUBLE) FROM insert_log
UNION ALL
SELECT 'timestamp', 'bigint', count(*), count("timestamp"), (SELECT count(*) FROM (SELECT DISTINCT "timestamp" FROM insert_log)), avg("timestamp" - (SELECT min("timestamp") FROM insert_log)) + (SELECT min("timestamp") FROM insert_log), stddev_samp("timestamp" - (SELECT min("timestamp") FROM insert_log)), min("timestamp"::DOUBLE), max("timestamp"::DOUBLE) FROM insert_log
UNION ALL
SELECT 'partition_id', 'bigint', count(*), count("partition_id"), (SELECT count(*) FROM (SELECT DISTINCT "partition_id" FROM insert_log)), avg("partition_id" - (SELECT min("partition_id") FROM insert_log)) + (SELECT min("partition_id") FROM insert_log), stddev_samp("partition_id" - (SELECT min("partition_id") FROM insert_log)), min("partition_id"::DOUBLE), max("partition_id"::DOUBLE) FROM insert_log
UNION ALL
SELECT 'segment_id', 'bigint', count(*), count("segment_id"), NULL::BIGINT, avg("segment_id" - (SELECT min("segment_id") FROM insert_log)) + (SELECT min("segment_id") FROM insert_log), stddev_samp("segment_id" - (SELECT min("segment_id") FROM insert_log)), min("segment_id"::DOUBLE), max("segment_id"::DOUBLE) FROM insert_log
UNION ALL
SELECT 'written_at', 'timestamp', count(*), count("written_at"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'title', 'string', count(*), count("title"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'category', 'string', count(*), count("category"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'score', 'double', count(*), count("score"), NULL::BIGINT, avg("score"::DOUBLE - (SELECT coalesce(min(CASE WHEN NOT isnan("score"::DOUBLE) AND NOT isinf("score"::DOUBLE) THEN "score"::DOUBLE END), 0.0) FROM insert_log)) + (SELECT coalesce(min(CASE WHEN NOT isnan("score"::DOUBLE) AND NOT isinf("score"::DOUBLE) THEN "score"::DOUBLE END), 0.0) FROM insert_log), stddev_samp("score"::DOUBLE - (SELECT coalesce(min(CASE WHEN NOT isnan("score"::DOUBLE) AND NOT isinf("score"::DOUBLE) THEN "score"::DOUBLE END), 0.0) FROM insert_log)), min("score"::DOUBLE), max("score"::DOUBLE) FROM insert_log
UNION ALL
SELECT 'embedding', 'array<float>', count(*), count("embedding"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'bin_code', 'binary', count(*), count("bin_code"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'terms', 'map<bigint,float>', count(*), count("terms"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'tags', 'array<string>', count(*), count("tags"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'ref_ids', 'array<bigint>', count(*), count("ref_ids"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
UNION ALL
SELECT 'meta', 'string', count(*), count("meta"), NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM insert_log
) AS p(column_name, data_type, row_count, non_null_count, distinct_count, mean, stddev, min, max)
