-- with: april_gas, usable_tags
SELECT tag_key, tag_value, source_id, channel, measured_at, sum_value, max_value, min_value,
       CAST(reading_count AS BIGINT) AS reading_count
FROM april_gas JOIN usable_tags USING (source_id, channel)
