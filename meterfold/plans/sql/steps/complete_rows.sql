-- with: dated_rows
SELECT * FROM dated_rows
WHERE sum_value IS NOT NULL AND min_value IS NOT NULL
  AND max_value IS NOT NULL AND reading_count IS NOT NULL
