-- with: complete_rows, usable_tags
SELECT tag_key, tag_value, channel, CAST(date_trunc('week', usage_day) AS DATE) AS week_start,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter,
       CASE WHEN sum(reading_count) > 0 THEN sum(sum_value) / sum(reading_count) END AS mean_value,
       count(DISTINCT source_id) AS source_count
FROM complete_rows JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
