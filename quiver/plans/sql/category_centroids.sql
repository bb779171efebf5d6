-- Per category: vector count, element-wise mean and mean norm of current rows.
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
), v AS (
    SELECT category, embedding::DOUBLE[] AS e FROM live WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), dims AS (
    SELECT category, i, avg(e[i]) AS m FROM v, range(1, 65) t(i) GROUP BY category, i
), c AS (
    SELECT category, list(m ORDER BY i) AS centroid FROM dims GROUP BY category
), n AS (
    SELECT category, count(*) AS n_vectors, avg(sqrt(list_dot_product(e, e))) AS mean_norm FROM v GROUP BY category
)
SELECT n.category, n.n_vectors, c.centroid, n.mean_norm
FROM n JOIN c ON n.category IS NOT DISTINCT FROM c.category
