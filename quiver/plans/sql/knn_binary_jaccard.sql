-- Jaccard KNN against request 5's code.
WITH q AS (
    SELECT bits AS qb, k, radius FROM probes WHERE probe_id = 5
), s AS (
    SELECT pk, "timestamp",
           CASE WHEN bin_code IS NOT NULL AND octet_length(bin_code) = 16 THEN
             CASE WHEN (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT | ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT | ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT | ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT | ('0x' || substr(hex(q.qb), 25, 8))::BIGINT))) = 0 THEN 0.0
                  ELSE 1.0 - (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT & ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT & ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT & ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT & ('0x' || substr(hex(q.qb), 25, 8))::BIGINT)))::DOUBLE / (bit_count((('0x' || substr(hex(bin_code), 1, 8))::BIGINT | ('0x' || substr(hex(q.qb), 1, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 9, 8))::BIGINT | ('0x' || substr(hex(q.qb), 9, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 17, 8))::BIGINT | ('0x' || substr(hex(q.qb), 17, 8))::BIGINT)) + bit_count((('0x' || substr(hex(bin_code), 25, 8))::BIGINT | ('0x' || substr(hex(q.qb), 25, 8))::BIGINT)))::DOUBLE END END AS jaccard_distance
    FROM insert_log, q
), hits AS (
    SELECT pk, "timestamp", jaccard_distance,
           row_number() OVER (ORDER BY jaccard_distance ASC, pk, "timestamp") AS rn
    FROM s, q
    WHERE jaccard_distance IS NOT NULL AND TRUE
)
SELECT rn::INTEGER AS rank, pk, "timestamp", jaccard_distance
FROM hits
WHERE rn <= (SELECT k FROM q)
ORDER BY rank
