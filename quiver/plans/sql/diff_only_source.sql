-- Key values held more often by the source than by the migrated copy.
WITH c AS (
    SELECT pk, sum(a)::BIGINT AS na, sum(b)::BIGINT AS nb FROM (
        SELECT pk, 1 AS a, 0 AS b FROM insert_log UNION ALL SELECT pk, 0, 1 FROM target_log) GROUP BY pk
)
SELECT pk FROM c, range(greatest(na - nb, 0))
