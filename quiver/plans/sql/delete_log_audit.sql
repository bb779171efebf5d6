-- Each distinct delete record: copies, versions it removes and its effect.
WITH recs AS (
    SELECT pk, "timestamp", partition_id, count(*) AS n_copies
    FROM delete_log GROUP BY pk, "timestamp", partition_id
), rem AS (
    SELECT r.pk, r."timestamp", r.partition_id, count(DISTINCT i."timestamp") AS removed_versions
    FROM recs r JOIN insert_log i
      ON i.pk = r.pk AND (r.partition_id IS NULL OR r.partition_id = i.partition_id)
     AND i."timestamp" < r."timestamp"
    GROUP BY r.pk, r."timestamp", r.partition_id
)
SELECT r.pk, r."timestamp", r.partition_id, r.n_copies,
       coalesce(m.removed_versions, 0)::BIGINT AS removed_versions,
       CASE WHEN r.pk NOT IN (SELECT pk FROM insert_log WHERE pk IS NOT NULL) THEN 'unknown_key'
            WHEN coalesce(m.removed_versions, 0) = 0 THEN 'no_effect'
            ELSE 'removes_versions' END AS effect
FROM recs r LEFT JOIN rem m
  ON m.pk = r.pk AND m."timestamp" = r."timestamp" AND m.partition_id IS NOT DISTINCT FROM r.partition_id
