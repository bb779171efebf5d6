-- One segment's rows, read from its storage folder (user fields, then system columns).
SELECT pk, title, category, score, embedding, bin_code, terms, tags, ref_ids, meta,
       "timestamp", partition_id, segment_id
FROM insert_log WHERE partition_id = 462300000000000101 AND segment_id = 462310000000000000
