-- Every stored row whose key occurs in two or more rows.
SELECT * FROM insert_log
WHERE pk IN (SELECT pk FROM insert_log WHERE pk IS NOT NULL GROUP BY pk HAVING count(*) > 1)
