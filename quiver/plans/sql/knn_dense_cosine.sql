-- Cosine KNN against request 1's dense vector; k from the request.
WITH q AS (
    SELECT dense::DOUBLE[] AS qv, k, radius FROM probes WHERE probe_id = 1
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
                AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
           THEN list_dot_product(embedding::DOUBLE[], q.qv) / (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(q.qv, q.qv))) END AS similarity
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", similarity,
           row_number() OVER (ORDER BY similarity DESC, pk, "timestamp") AS rn
    FROM s, q
    WHERE similarity IS NOT NULL AND similarity >= 0.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", similarity
FROM hits
WHERE rn <= (SELECT k FROM q)
ORDER BY rank
