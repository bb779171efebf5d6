-- Stored rows whose key occurs in exactly one row.
SELECT * FROM insert_log
WHERE pk IN (SELECT pk FROM insert_log WHERE pk IS NOT NULL GROUP BY pk HAVING count(*) = 1)
