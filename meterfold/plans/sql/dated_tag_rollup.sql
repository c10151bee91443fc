-- with: april_gas, april_windows
SELECT window_end, tag_key, tag_value,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas
JOIN tag_history USING (source_id, channel)
JOIN april_windows ON granularity = 'day' AND measured_at = closes_at
WHERE tag_key <> 'asset' AND tag_value <> 'channel'
  AND coalesce(valid_from < measured_at, true) AND coalesce(measured_at <= valid_until, true)
GROUP BY ALL
