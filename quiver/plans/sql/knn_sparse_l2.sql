-- Sparse Euclidean KNN against request 12's terms, k = 5, distance <= 1000.
WITH q AS (
    SELECT terms AS qt, k, radius FROM probes WHERE probe_id = 12
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN terms IS NOT NULL THEN sqrt(coalesce(list_sum(list_transform(map_entries(terms), lambda e: (e.value::DOUBLE - coalesce(q.qt[e.key]::DOUBLE, 0.0)) * (e.value::DOUBLE - coalesce(q.qt[e.key]::DOUBLE, 0.0)))), 0.0)
                + coalesce(list_sum(list_transform(map_entries(q.qt), lambda e: CASE WHEN terms[e.key] IS NULL THEN e.value::DOUBLE * e.value::DOUBLE ELSE 0.0 END)), 0.0)) END AS distance
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", distance,
           row_number() OVER (ORDER BY distance ASC, pk, "timestamp") AS rn
    FROM s, q
    WHERE distance IS NOT NULL AND distance <= 1000.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", distance
FROM hits
WHERE rn <= 5
ORDER BY rank
