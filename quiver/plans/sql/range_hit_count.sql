-- Uncapped hits of every dense RANGE request.
WITH q AS (
    SELECT probe_id, metric, k, radius, dense::DOUBLE[] AS qv FROM probes
    WHERE search_type = 'RANGE' AND metric IN ('COSINE', 'L2', 'IP')
), s AS (
    SELECT q.probe_id, q.metric, q.k, q.radius,
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) THEN list_dot_product(embedding::DOUBLE[], q.qv) END AS ip,
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) THEN sqrt(list_sum(list_transform(list_zip(embedding::DOUBLE[], q.qv), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS l2,
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
                THEN list_dot_product(embedding::DOUBLE[], q.qv) / (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(q.qv, q.qv))) END AS cos
    FROM q, insert_log
)
SELECT probe_id, metric, hits AS hit_count, least(hits, k)::BIGINT AS returned_count FROM (
    SELECT probe_id, any_value(metric) AS metric, any_value(k) AS k,
           count(CASE WHEN (metric = 'COSINE' AND cos >= 1.0 - radius) OR (metric = 'L2' AND l2 <= radius)
                           OR (metric = 'IP' AND ip >= radius) THEN 1 END)::BIGINT AS hits
    FROM s GROUP BY probe_id)
