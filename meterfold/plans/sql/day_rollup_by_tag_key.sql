-- with: april_consolidations
SELECT window_end, tag_value AS zip_code, sum_value, min_value, max_value, counter
FROM april_consolidations WHERE granularity = 'day' AND tag_key = 'zipCode'
