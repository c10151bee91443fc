WITH days AS (
    SELECT *, TRY_CAST(left(window_start, 10) AS DATE) AS usage_day,
           min_value > max_value AND NOT isnan(min_value) AS reversed
    FROM consolidations
    WHERE granularity = 'day' AND sum_value IS NOT NULL AND min_value IS NOT NULL
      AND max_value IS NOT NULL AND counter IS NOT NULL
      AND window_start = strftime(usage_day, '%Y-%m-%dT00:00:00.000+02:00')
      AND window_end = strftime(usage_day + 1, '%Y-%m-%dT00:00:00.000+02:00')
)
SELECT tag_key, tag_value, channel, CAST(date_trunc('month', usage_day) AS DATE) AS month_start,
       sum(sum_value) AS sum_value, min(if(reversed, max_value, min_value)) AS min_value,
       max(if(reversed, min_value, max_value)) AS max_value, CAST(sum(counter) AS BIGINT) AS counter,
       CAST(count(*) AS INTEGER) AS day_count, count(*) = max(day(last_day(usage_day))) AS complete
FROM days GROUP BY ALL
