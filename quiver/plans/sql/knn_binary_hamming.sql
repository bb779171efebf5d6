-- Hamming KNN against request 4's code.
WITH q AS (
    SELECT bits AS qb, k, radius FROM probes WHERE probe_id = 4
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN bin_code IS NOT NULL AND octet_length(bin_code) = 16
           THEN (bit_count(xor(('0x' || substr(hex(bin_code), 1, 8))::BIGINT, ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 9, 8))::BIGINT, ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 17, 8))::BIGINT, ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count(xor(('0x' || substr(hex(bin_code), 25, 8))::BIGINT, ('0x' || substr(hex(q.qb), 25, 8))::BIGINT)))::INTEGER END AS hamming_distance
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", hamming_distance,
           row_number() OVER (ORDER BY hamming_distance ASC, pk, "timestamp") AS rn
    FROM s, q
    WHERE hamming_distance IS NOT NULL AND TRUE
)
SELECT rn::INTEGER AS rank, pk, "timestamp", hamming_distance
FROM hits
WHERE rn <= (SELECT k FROM q)
ORDER BY rank
