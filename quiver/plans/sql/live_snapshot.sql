-- Current rows: per key the newest version (verbatim repeats once), unless
-- conflicted or removed by a strictly later delete in its partition or all.
WITH newest AS (
    SELECT pk, max("timestamp") AS ts FROM insert_log GROUP BY pk
), top AS (
    SELECT DISTINCT i.* FROM insert_log i JOIN newest n ON i.pk = n.pk AND i."timestamp" = n.ts
), clean AS (
    SELECT * FROM top WHERE pk IN (SELECT pk FROM top GROUP BY pk HAVING count(*) = 1)
)
SELECT * FROM clean c
WHERE NOT EXISTS (
    SELECT 1 FROM delete_log d
    WHERE d.pk = c.pk AND d."timestamp" > c."timestamp"
      AND (d.partition_id IS NULL OR d.partition_id = c.partition_id))
