-- Per dense KNN request naming a category: its k best rows of that category.
WITH q AS (
    SELECT probe_id, metric, k, category, dense::DOUBLE[] AS qv FROM probes
    WHERE search_type = 'KNN' AND metric IN ('COSINE', 'L2', 'IP') AND category IS NOT NULL
), s AS (
    SELECT q.probe_id, q.metric, q.k, i.pk, i."timestamp",
           CASE WHEN NOT (embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))) THEN NULL
                WHEN q.metric = 'IP' THEN list_dot_product(embedding::DOUBLE[], q.qv)
                WHEN q.metric = 'L2' THEN sqrt(list_sum(list_transform(list_zip(embedding::DOUBLE[], q.qv), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                WHEN list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
                THEN list_dot_product(embedding::DOUBLE[], q.qv) / (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(q.qv, q.qv)))
           END AS score
    FROM q JOIN insert_log i ON i.category = q.category
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id
             ORDER BY CASE WHEN metric = 'L2' THEN score ELSE -score END, pk, "timestamp") AS rn
    FROM s WHERE score IS NOT NULL AND ((metric = 'L2' AND score <= 100.0) OR (metric <> 'L2' AND score >= 0.0))
)
SELECT probe_id, rn::INTEGER AS rank, pk, "timestamp", score FROM kept WHERE rn <= k
