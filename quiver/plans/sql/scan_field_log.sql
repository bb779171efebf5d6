-- Plain scan.
SELECT pk, "timestamp", embedding FROM insert_log WHERE partition_id = 462300000000000101 AND segment_id = 462310000000000000
