-- Running per-category statistics, once the whole insert log has streamed in.
SELECT category, count(*) AS count, avg(score) AS avg_score, max("timestamp") AS latest_timestamp
FROM insert_log GROUP BY category
