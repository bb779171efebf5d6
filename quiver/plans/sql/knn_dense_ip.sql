-- Inner-product KNN against request 3.
WITH q AS (
    SELECT dense::DOUBLE[] AS qv, k, radius FROM probes WHERE probe_id = 3
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
           THEN list_dot_product(embedding::DOUBLE[], q.qv) END AS inner_product
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", inner_product,
           row_number() OVER (ORDER BY inner_product DESC, pk, "timestamp") AS rn
    FROM s, q
    WHERE inner_product IS NOT NULL AND inner_product >= 0.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", inner_product
FROM hits
WHERE rn <= (SELECT k FROM q)
ORDER BY rank
