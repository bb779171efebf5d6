-- Cosine KNN of request 1 over the current rows only.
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
), q AS (
    SELECT dense::DOUBLE[] AS qv, k FROM probes WHERE probe_id = 1
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                     AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
                     AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
                THEN list_dot_product(embedding::DOUBLE[], q.qv)
                     / (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(q.qv, q.qv)))
           END AS similarity
    FROM live, q
), hits AS (
    SELECT pk, "timestamp", similarity, row_number() OVER (ORDER BY similarity DESC, pk) AS rn
    FROM s WHERE similarity IS NOT NULL AND similarity >= 0.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", similarity FROM hits WHERE rn <= (SELECT k FROM q)
