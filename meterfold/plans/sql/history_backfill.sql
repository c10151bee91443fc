-- with: complete_rows, usable_tags
WITH windowed AS (
    SELECT *, 'day' AS granularity, usage_day AS opens, usage_day + INTERVAL 1 DAY AS closes
    FROM complete_rows WHERE at_midnight
    UNION ALL
    SELECT *, 'month', month_start, month_start + INTERVAL 1 MONTH FROM complete_rows
)
SELECT tag_key, tag_value, channel, granularity,
       strftime(opens, '%Y-%m-%dT00:00:00.000+02:00') AS window_start,
       strftime(closes, '%Y-%m-%dT00:00:00.000+02:00') AS window_end,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM windowed JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
