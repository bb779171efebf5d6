-- Per partition and segment: rows, keys, version range, repeats and late rows.
WITH d AS (SELECT partition_id, segment_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM insert_log) GROUP BY ALL)
SELECT i.partition_id, i.segment_id, count(*) AS n_rows, count(DISTINCT i.pk) AS n_keys,
       min(i."timestamp") AS min_version, max(i."timestamp") AS max_version,
       (count(*) - any_value(d.n_distinct))::BIGINT AS n_repeats,
       count(CASE WHEN epoch_us(i.written_at) - (i."timestamp" >> 18) * 1000 > 3600000000 THEN 1 END) AS n_late
FROM insert_log i JOIN d ON i.partition_id = d.partition_id AND i.segment_id = d.segment_id
GROUP BY i.partition_id, i.segment_id
