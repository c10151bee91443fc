-- with: april_consolidations
WITH fresh AS (SELECT * FROM april_consolidations WHERE granularity = 'day')
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM consolidations
ANTI JOIN fresh USING (tag_key, tag_value, channel, granularity, window_start, window_end)
