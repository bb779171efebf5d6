-- The first three simple columns of every stored row.
SELECT pk, "timestamp", partition_id FROM insert_log
