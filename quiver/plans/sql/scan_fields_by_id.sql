-- Plain scan.
SELECT pk, category FROM insert_log
