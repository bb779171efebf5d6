-- Every request of the request table against the current rows, each by its
-- own type, metric, k, radius and category filter.
WITH newest AS (
    SELECT pk, max("timestamp") AS ts FROM insert_log GROUP BY pk
), top AS (
    SELECT DISTINCT i.* FROM insert_log i JOIN newest n ON i.pk = n.pk AND i."timestamp" = n.ts
), clean AS (
    SELECT * FROM top WHERE pk IN (SELECT pk FROM top GROUP BY pk HAVING count(*) = 1)
), live AS (
    SELECT * FROM clean c
    WHERE NOT EXISTS (
        SELECT 1 FROM delete_log d
        WHERE d.pk = c.pk AND d."timestamp" > c."timestamp"
          AND (d.partition_id IS NULL OR d.partition_id = c.partition_id))
), s AS (
    SELECT p.probe_id, p.search_type, p.metric, p.k, p.radius, l.pk,
           CASE
             WHEN p.metric IN ('COSINE', 'IP', 'L2') AND NOT (embedding IS NOT NULL AND len(embedding) = 64 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))) THEN NULL
             WHEN p.metric = 'IP' THEN list_dot_product(embedding::DOUBLE[], p.dense::DOUBLE[])
             WHEN p.metric = 'L2' THEN sqrt(list_sum(list_transform(list_zip(embedding::DOUBLE[], p.dense::DOUBLE[]), lambda t: (t[1] - t[2]) * (t[1] - t[2]))))
             WHEN p.metric = 'COSINE' THEN CASE WHEN list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
                  THEN list_dot_product(embedding::DOUBLE[], p.dense::DOUBLE[]) / (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(p.dense::DOUBLE[], p.dense::DOUBLE[]))) END
             WHEN bin_code IS NULL OR octet_length(bin_code) <> 16 THEN NULL
             WHEN p.metric = 'HAMMING' THEN (bit_count(xor(('0x' || substr(hex(bin_code), 1, 8))::BIGINT, ('0x' || substr(hex(p.bits), 1, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 9, 8))::BIGINT, ('0x' || substr(hex(p.bits), 9, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 17, 8))::BIGINT, ('0x' || substr(hex(p.bits), 17, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 25, 8))::BIGINT, ('0x' || substr(hex(p.bits), 25, 8))::BIGINT)))::DOUBLE
             WHEN (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT | ('0x' || substr(hex(p.bits), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT | ('0x' || substr(hex(p.bits), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT | ('0x' || substr(hex(p.bits), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT | ('0x' || substr(hex(p.bits), 25, 8))::BIGINT))) = 0 THEN 0.0
             ELSE 1.0 - (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT & ('0x' || substr(hex(p.bits), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT & ('0x' || substr(hex(p.bits), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT & ('0x' || substr(hex(p.bits), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT & ('0x' || substr(hex(p.bits), 25, 8))::BIGINT)))::DOUBLE / (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT | ('0x' || substr(hex(p.bits), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT | ('0x' || substr(hex(p.bits), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT | ('0x' || substr(hex(p.bits), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT | ('0x' || substr(hex(p.bits), 25, 8))::BIGINT)))::DOUBLE
           END AS score
    FROM probes p JOIN live l ON p.category IS NULL OR l.category = p.category
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id
             ORDER BY CASE WHEN metric IN ('COSINE', 'IP') THEN -score ELSE score END, pk) AS rn
    FROM s
    WHERE score IS NOT NULL AND (
          (search_type = 'KNN' AND ((metric IN ('COSINE', 'IP') AND score >= 0.0) OR (metric = 'L2' AND score <= 100.0)
                                    OR metric IN ('HAMMING', 'JACCARD')))
       OR (search_type = 'RANGE' AND ((metric = 'COSINE' AND score >= 1.0 - radius) OR (metric = 'IP' AND score >= radius)
                                      OR (metric IN ('L2', 'HAMMING', 'JACCARD') AND score <= radius))))
)
SELECT probe_id, rn::INTEGER AS rank, pk, score FROM kept WHERE rn <= k
