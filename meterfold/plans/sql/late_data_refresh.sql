-- with: loaded_april_gas, usable_tags
WITH flagged AS (
    SELECT l.*, [l.sum_value, l.min_value, l.max_value, l.reading_count] IS DISTINCT FROM
                [d.sum_value, d.min_value, d.max_value, d.reading_count] AS changed
    FROM loaded_april_gas l LEFT JOIN daily_measurements d USING (source_id, channel, measured_at)
)
SELECT tag_key, tag_value, channel, granularity, window_start, window_end,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM flagged JOIN usable_tags USING (source_id, channel)
GROUP BY ALL HAVING bool_or(changed)
