-- Euclidean KNN against request 2, distances up to 100.
WITH q AS (
    SELECT dense::DOUBLE[] AS qv, k, radius FROM probes WHERE probe_id = 2
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
           THEN sqrt(list_sum(list_transform(list_zip(embedding::DOUBLE[], q.qv), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END AS distance
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", distance,
           row_number() OVER (ORDER BY distance ASC, pk, "timestamp") AS rn
    FROM s, q
    WHERE distance IS NOT NULL AND distance <= 100.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", distance
FROM hits
WHERE rn <= (SELECT k FROM q)
ORDER BY rank
