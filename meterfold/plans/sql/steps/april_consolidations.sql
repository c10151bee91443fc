-- with: april_gas, april_windows, old_tags
SELECT tag_key, tag_value, channel, granularity, window_start, window_end,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas
JOIN old_tags USING (source_id, channel)
JOIN april_windows ON measured_at > opens_at AND measured_at <= closes_at
WHERE granularity = 'month' OR measured_at = closes_at
GROUP BY ALL
