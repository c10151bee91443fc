-- with: finite_rows, usable_tags
WITH sums AS (
    SELECT tag_key, tag_value,
           sum(sum_value) FILTER (month_start = DATE '2016-04-01') AS april_sum,
           sum(sum_value) FILTER (month_start = DATE '2016-03-01') AS march_sum
    FROM finite_rows JOIN usable_tags USING (source_id, channel)
    WHERE channel = 'GDT' AND month_start IN (DATE '2016-03-01', DATE '2016-04-01')
    GROUP BY ALL
), last_year AS (
    SELECT tag_key, tag_value, sum_value AS last_year_sum FROM consolidations
    WHERE channel = 'GDT' AND granularity = 'month' AND isfinite(sum_value)
      AND window_start = '2015-04-01T00:00:00.000+02:00'
      AND window_end = '2015-05-01T00:00:00.000+02:00'
)
SELECT *,
       CASE WHEN march_sum > 0 THEN (april_sum / 30) / (march_sum / 31) END AS month_ratio,
       CASE WHEN last_year_sum > 0 THEN april_sum / last_year_sum END AS year_ratio
FROM sums LEFT JOIN last_year USING (tag_key, tag_value)
