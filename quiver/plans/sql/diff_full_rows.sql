-- User-field rows held more often by one side: current rows vs migrated copy.
WITH newest AS (
    SELECT pk, max("timestamp") AS ts FROM insert_log GROUP BY pk
), top AS (
    SELECT DISTINCT i.* FROM insert_log i JOIN newest n ON i.pk = n.pk AND i."timestamp" = n.ts
), clean AS (
    SELECT * FROM top WHERE pk IN (SELECT pk FROM top GROUP BY pk HAVING count(*) = 1)
), live AS (
    SELECT * FROM clean c
    WHERE NOT EXISTS (
        SELECT 1 FROM delete_log d
        WHERE d.pk = c.pk AND d."timestamp" > c."timestamp"
          AND (d.partition_id IS NULL OR d.partition_id = c.partition_id))
), c AS (
    SELECT pk, title, category, score, embedding, tags, ref_ids, meta, sum(a)::BIGINT AS na, sum(b)::BIGINT AS nb
    FROM (SELECT pk, title, category, score, embedding, tags, ref_ids, meta, 1 AS a, 0 AS b FROM live
          UNION ALL
          SELECT pk, title, category, score, embedding, tags, ref_ids, meta, 0, 1 FROM target_log)
    GROUP BY ALL
)
SELECT 'source_only' AS side, pk, title, category, score, embedding, tags, ref_ids, meta FROM c, range(greatest(na - nb, 0))
UNION ALL
SELECT 'target_only', pk, title, category, score, embedding, tags, ref_ids, meta FROM c, range(greatest(nb - na, 0))
