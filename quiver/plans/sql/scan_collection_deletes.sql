-- Plain scan.
SELECT * FROM delete_log
