-- Rows, keys and late rows per partition and hour of version time.
SELECT partition_id,
       date_trunc('hour', make_timestamp((("timestamp" >> 18) * 1000)::BIGINT)) AS hour_start,
       count(*) AS n_rows, count(DISTINCT pk) AS n_keys,
       count(CASE WHEN epoch_us(written_at) - ("timestamp" >> 18) * 1000 > 3600000000 THEN 1 END) AS n_late
FROM insert_log GROUP BY ALL
