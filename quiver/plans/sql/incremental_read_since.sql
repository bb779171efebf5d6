-- Plain scan.
SELECT * FROM insert_log WHERE "timestamp" > 465985496678400000
