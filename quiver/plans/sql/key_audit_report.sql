-- Row counts by key multiplicity.
WITH kc AS (SELECT pk, count(*) AS n FROM insert_log GROUP BY pk)
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(CASE WHEN pk IS NOT NULL AND n > 1 THEN n END), 0)::BIGINT AS duplicate_rows,
       coalesce(sum(CASE WHEN pk IS NOT NULL AND n = 1 THEN n END), 0)::BIGINT AS unique_rows,
       count(CASE WHEN pk IS NOT NULL AND n > 1 THEN 1 END)::BIGINT AS duplicate_keys,
       coalesce(sum(CASE WHEN pk IS NULL THEN n END), 0)::BIGINT AS null_key_rows
FROM kc
