-- Every row by score descending (NaN first, NULL last), then version, with its rank.
SELECT pk, "timestamp", score,
       rank() OVER (ORDER BY score DESC NULLS LAST, "timestamp" ASC) AS rank
FROM insert_log
