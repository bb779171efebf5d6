-- Sparse inner-product KNN against request 13's terms, k = 5.
WITH q AS (
    SELECT terms AS qt, k, radius FROM probes WHERE probe_id = 13
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN terms IS NOT NULL THEN coalesce(list_sum(list_transform(map_entries(terms), lambda e: e.value::DOUBLE * coalesce(q.qt[e.key]::DOUBLE, 0.0))), 0.0) END AS inner_product
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", inner_product,
           row_number() OVER (ORDER BY inner_product DESC, pk, "timestamp") AS rn
    FROM s, q
    WHERE inner_product IS NOT NULL AND inner_product >= 0.0
)
SELECT rn::INTEGER AS rank, pk, "timestamp", inner_product
FROM hits
WHERE rn <= 5
ORDER BY rank
