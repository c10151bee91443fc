-- with: april_gas, april_windows, usable_tags
SELECT tag_key, tag_value, channel, granularity, window_start, window_end,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas
JOIN usable_tags USING (source_id, channel)
JOIN april_windows ON granularity = 'day' AND measured_at = closes_at
GROUP BY ALL
