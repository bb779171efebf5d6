-- Plain scan.
SELECT * FROM insert_log
