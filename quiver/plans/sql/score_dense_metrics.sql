-- Inner product, distance and cosine of every stored row against request 1.
WITH q AS (SELECT dense::DOUBLE[] AS qv FROM probes WHERE probe_id = 1)
SELECT pk, "timestamp",
       CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
           THEN list_dot_product(embedding::DOUBLE[], q.qv) END AS inner_product,
       CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
           THEN sqrt(list_sum(list_transform(list_zip(embedding::DOUBLE[], q.qv), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance,
       CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
                AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
           THEN list_dot_product(embedding::DOUBLE[], q.qv) / (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(q.qv, q.qv))) END AS similarity
FROM insert_log, q
