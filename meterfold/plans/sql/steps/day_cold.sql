-- with: finite_rows
SELECT usage_day, greatest(18 - sum(sum_value) / sum(reading_count), 0) AS cold
FROM finite_rows WHERE channel = 'TMP' AND reading_count > 0 GROUP BY usage_day
