-- Multiset comparison of the key columns of source and migrated copy.
WITH c AS (
    SELECT pk, sum(a)::BIGINT AS na, sum(b)::BIGINT AS nb FROM (
        SELECT pk, 1 AS a, 0 AS b FROM insert_log UNION ALL SELECT pk, 0, 1 FROM target_log) GROUP BY pk
)
SELECT sum(na)::BIGINT AS a_total, sum(nb)::BIGINT AS b_total,
       sum(greatest(na - nb, 0))::BIGINT AS a_only, sum(greatest(nb - na, 0))::BIGINT AS b_only
FROM c
