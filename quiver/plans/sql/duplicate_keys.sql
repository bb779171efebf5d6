-- Non-null keys held by more than one stored row.
SELECT pk, count(*) AS n_rows FROM insert_log WHERE pk IS NOT NULL GROUP BY pk HAVING count(*) > 1
