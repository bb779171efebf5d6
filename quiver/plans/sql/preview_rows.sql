-- The first 20 rows by key, version and segment.
SELECT row_number() OVER (ORDER BY pk, "timestamp", segment_id)::INTEGER AS position,
       pk, "timestamp", segment_id, title
FROM insert_log
ORDER BY pk, "timestamp", segment_id
LIMIT 20
