-- Binary (request 4's code) and sparse (request 11's terms) scores of every stored row.
WITH q AS (
    SELECT (SELECT bits FROM probes WHERE probe_id = 4) AS qb,
           (SELECT terms FROM probes WHERE probe_id = 11) AS qt
)
SELECT pk, "timestamp",
       CASE WHEN bin_code IS NOT NULL AND octet_length(bin_code) = 16
           THEN (bit_count(xor(('0x' || substr(hex(bin_code), 1, 8))::BIGINT, ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 9, 8))::BIGINT, ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 17, 8))::BIGINT, ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 25, 8))::BIGINT, ('0x' || substr(hex(q.qb), 25, 8))::BIGINT)))::INTEGER END AS hamming_distance,
       CASE WHEN bin_code IS NOT NULL AND octet_length(bin_code) = 16 THEN
             CASE WHEN (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT | ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT | ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT | ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT | ('0x' || substr(hex(q.qb), 25, 8))::BIGINT))) = 0 THEN 0.0
                  ELSE 1.0 - (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT & ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT & ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT & ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT & ('0x' || substr(hex(q.qb), 25, 8))::BIGINT)))::DOUBLE / (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT | ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT | ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT | ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT | ('0x' || substr(hex(q.qb), 25, 8))::BIGINT)))::DOUBLE END END AS jaccard_distance,
       CASE WHEN terms IS NOT NULL THEN coalesce(list_sum(list_transform(map_entries(terms), lambda e: e.value::DOUBLE * coalesce(q.qt[e.key]::DOUBLE, 0.0))), 0.0) END AS sparse_ip,
       CASE WHEN terms IS NOT NULL THEN sqrt(coalesce(list_sum(list_transform(map_entries(terms), lambda e: (e.value::DOUBLE - coalesce(q.qt[e.key]::DOUBLE, 0.0)) * (e.value::DOUBLE - coalesce(q.qt[e.key]::DOUBLE, 0.0)))), 0.0)
                + coalesce(list_sum(list_transform(map_entries(q.qt), lambda e: CASE WHEN terms[e.key] IS NULL THEN e.value::DOUBLE * e.value::DOUBLE ELSE 0.0 END)), 0.0)) END AS sparse_l2,
       CASE WHEN terms IS NOT NULL AND sqrt(coalesce(list_sum(list_transform(map_values(terms), lambda v: v::DOUBLE * v::DOUBLE)), 0.0)) > 0
           THEN coalesce(list_sum(list_transform(map_entries(terms), lambda e: e.value::DOUBLE * coalesce(q.qt[e.key]::DOUBLE, 0.0))), 0.0) / (sqrt(coalesce(list_sum(list_transform(map_values(terms), lambda v: v::DOUBLE * v::DOUBLE)), 0.0)) * sqrt(list_sum(list_transform(map_values(q.qt), lambda v: v::DOUBLE * v::DOUBLE)))) END AS sparse_cosine
FROM insert_log, q
