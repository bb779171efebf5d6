-- Per category: rows, mean score, latest version.
SELECT category, count(*) AS count, avg(score) AS avg_score, max("timestamp") AS latest_timestamp
FROM insert_log GROUP BY category
