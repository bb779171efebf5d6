-- Write history per inserted key; liveness against deletes after the last version.
WITH h AS (
    SELECT pk, count(*) AS n_rows, count(DISTINCT "timestamp") AS n_versions,
           min("timestamp") AS first_version, max("timestamp") AS last_version,
           count(DISTINCT segment_id) AS n_segments
    FROM insert_log GROUP BY pk
), nd AS (
    SELECT pk, count(*) AS n_deletes FROM delete_log GROUP BY pk
), parts AS (
    SELECT DISTINCT i.pk, i.partition_id FROM insert_log i JOIN h ON i.pk = h.pk AND i."timestamp" = h.last_version
)
SELECT h.pk, h.n_rows, h.n_versions, h.first_version, h.last_version,
       coalesce(nd.n_deletes, 0)::BIGINT AS n_deletes, h.n_segments,
       NOT EXISTS (
           SELECT 1 FROM delete_log d JOIN parts p ON d.pk = p.pk
           WHERE d.pk = h.pk AND d."timestamp" > h.last_version
             AND (d.partition_id IS NULL OR d.partition_id = p.partition_id)) AS is_live
FROM h LEFT JOIN nd ON h.pk = nd.pk
