-- with: dated_rows
SELECT * FROM dated_rows WHERE isfinite(sum_value)
