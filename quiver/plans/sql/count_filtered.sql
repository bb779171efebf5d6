-- All rows and rows with score above 0.5 (NaN counts as above).
SELECT count(*) AS total_rows, count(CASE WHEN score > 0.5 THEN 1 END) AS matching_rows FROM insert_log
