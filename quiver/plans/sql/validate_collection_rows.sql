-- Stored rows breaking the declared limits, with sorted breach codes.
WITH v AS (
    SELECT pk, "timestamp", segment_id, list_sort(list_filter([
        CASE WHEN title IS NULL THEN 'title_null' END,
        CASE WHEN octet_length(encode(title)) > 256 THEN 'title_too_long' END,
        CASE WHEN octet_length(encode(category)) > 32 THEN 'category_too_long' END,
        CASE WHEN embedding IS NULL THEN 'embedding_null' END,
        CASE WHEN embedding IS NOT NULL AND len(embedding) <> 64 THEN 'embedding_dim' END,
        CASE WHEN embedding IS NOT NULL AND len(embedding) = 64
                  AND NOT list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
             THEN 'embedding_not_finite' END,
        CASE WHEN bin_code IS NOT NULL AND octet_length(bin_code) <> 16 THEN 'bin_code_size' END,
        CASE WHEN len(tags) > 5 THEN 'tags_capacity' END,
        CASE WHEN list_bool_or(list_transform(tags, lambda t: octet_length(encode(t)) > 32)) THEN 'tag_too_long' END,
        CASE WHEN len(ref_ids) > 5 THEN 'ref_ids_capacity' END,
        CASE WHEN meta IS NOT NULL AND NOT json_valid(meta) THEN 'meta_not_json' END], lambda c: c IS NOT NULL)) AS violations
    FROM insert_log
)
SELECT * FROM v WHERE len(violations) > 0
