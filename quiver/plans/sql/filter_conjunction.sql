-- Rows of category 'news' with score above 0.8.
SELECT pk, "timestamp", category, score FROM insert_log WHERE category = 'news' AND score > 0.8
