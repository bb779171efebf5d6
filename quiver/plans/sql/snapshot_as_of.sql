-- Rows as they stood at version 465985496678400000 (2026-05-01T00:00Z << 18).
WITH ins AS (
    SELECT * FROM insert_log WHERE "timestamp" <= 465985496678400000
), del AS (
    SELECT * FROM delete_log WHERE "timestamp" <= 465985496678400000
), newest AS (
    SELECT pk, max("timestamp") AS ts FROM ins GROUP BY pk
), top AS (
    SELECT DISTINCT i.* FROM ins i JOIN newest n ON i.pk = n.pk AND i."timestamp" = n.ts
), clean AS (
    SELECT * FROM top WHERE pk IN (SELECT pk FROM top GROUP BY pk HAVING count(*) = 1)
)
SELECT * FROM clean c
WHERE NOT EXISTS (
    SELECT 1 FROM del d
    WHERE d.pk = c.pk AND d."timestamp" > c."timestamp"
      AND (d.partition_id IS NULL OR d.partition_id = c.partition_id))
