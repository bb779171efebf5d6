-- Per key: missing, extra, duplicated or changed against the migrated copy.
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
), b AS (
    SELECT pk, count(*) AS nb FROM target_log GROUP BY pk
), pairs AS (
    SELECT coalesce(a.pk, t.pk) AS pk, a.pk IS NOT NULL AS has_a,
           list_filter([
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.category IS DISTINCT FROM t.category THEN 'category' END,
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.embedding IS DISTINCT FROM t.embedding THEN 'embedding' END,
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.meta IS DISTINCT FROM t.meta THEN 'meta' END,
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.ref_ids IS DISTINCT FROM t.ref_ids THEN 'ref_ids' END,
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.score IS DISTINCT FROM t.score THEN 'score' END,
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.tags IS DISTINCT FROM t.tags THEN 'tags' END,
               CASE WHEN a.pk IS NOT NULL AND t.pk IS NOT NULL AND a.title IS DISTINCT FROM t.title THEN 'title' END],
               lambda x: x IS NOT NULL) AS diff
    FROM live a FULL OUTER JOIN target_log t ON a.pk = t.pk
), per AS (
    SELECT p.pk, bool_or(p.has_a) AS has_a, coalesce(any_value(b.nb), 0) AS nb,
           list_sort(list_distinct(flatten(list(p.diff)))) AS fields
    FROM pairs p LEFT JOIN b ON p.pk = b.pk GROUP BY p.pk
)
SELECT pk,
       CASE WHEN nb >= 2 THEN 'duplicated' WHEN has_a AND nb = 0 THEN 'missing'
            WHEN NOT has_a AND nb = 1 THEN 'extra' ELSE 'changed' END AS status,
       CASE WHEN has_a AND nb >= 1 THEN fields ELSE []::VARCHAR[] END AS changed_fields
FROM per
WHERE nb >= 2 OR (has_a AND nb = 0) OR (NOT has_a AND nb = 1) OR len(fields) > 0
