-- lang / source / n_tokens / has_chunk from each row's JSON meta text.
WITH m AS (
    SELECT pk, "timestamp", CASE WHEN json_valid(meta) THEN meta END AS jm FROM insert_log
), o AS (
    SELECT pk, "timestamp", CASE WHEN json_type(jm) = 'OBJECT' THEN jm END AS obj FROM m
)
SELECT pk, "timestamp",
       CASE WHEN json_type(obj, '$.lang') = 'VARCHAR' THEN obj ->> '$.lang' END AS lang,
       CASE WHEN json_type(obj, '$.source') = 'VARCHAR' THEN obj ->> '$.source' END AS source,
       CASE WHEN json_type(obj, '$.n_tokens') IN ('BIGINT', 'UBIGINT') THEN (obj ->> '$.n_tokens')::BIGINT END AS n_tokens,
       CASE WHEN obj IS NOT NULL THEN json_exists(obj, '$.chunk') END AS has_chunk
FROM o
