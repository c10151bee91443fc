-- with: april_gas, usable_tags
WITH windowed AS (
    SELECT *, unnest(generate_series(usage_day, DATE '2016-04-30', INTERVAL 1 DAY)) AS through
    FROM april_gas
)
SELECT tag_key, tag_value, CAST(through AS DATE) AS through_day,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM windowed JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
