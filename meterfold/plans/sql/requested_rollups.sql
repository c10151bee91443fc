-- with: request_windows, complete_rows, usable_tags
SELECT request_id, window_start, window_end, tag_key, tag_value,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM complete_rows
JOIN usable_tags USING (source_id, channel)
JOIN request_windows USING (channel)
WHERE measured_at > opens_at AND measured_at <= end_at
  AND (granularity = 'month' OR measured_at = closes_at)
GROUP BY ALL
