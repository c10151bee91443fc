-- with: complete_rows, usable_tags
SELECT tag_key, tag_value, channel, month_start,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter,
       max(measured_at) AS latest_at
FROM complete_rows JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
