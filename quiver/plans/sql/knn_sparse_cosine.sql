-- Sparse cosine KNN against request 11's terms, k = 10.
WITH q AS (
    SELECT terms AS qt, k, radius FROM probes WHERE probe_id = 11
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN terms IS NOT NULL AND sqrt(coalesce(list_sum(list_transform(map_values(terms), lambda v: v::DOUBLE * v::DOUBLE)), 0.0)) > 0
           THEN coalesce(list_sum(list_transform(map_entries(terms), lambda e: e.value::DOUBLE * coalesce(q.qt[e.key]::DOUBLE, 0.0))), 0.0) / (sqrt(coalesce(list_sum(list_transform(map_values(terms), lambda v: v::DOUBLE * v::DOUBLE)), 0.0)) * sqrt(list_sum(list_transform(map_values(q.qt), lambda v: v::DOUBLE * v::DOUBLE)))) END AS similarity
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", similarity,
           row_number() OVER (ORDER BY similarity DESC, pk, "timestamp") AS rn
    FROM s, q
    WHERE similarity IS NOT NULL AND similarity >= 0.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", similarity
FROM hits
WHERE rn <= 10
ORDER BY rank
