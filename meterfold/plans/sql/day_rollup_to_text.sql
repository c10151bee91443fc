-- with: april_consolidations
SELECT window_end, tag_key, tag_value, sum_value, min_value, max_value, counter
FROM april_consolidations WHERE granularity = 'day'
