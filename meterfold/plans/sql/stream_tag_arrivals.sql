-- with: april_gas, new_tags
SELECT tag_key, tag_value,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas JOIN new_tags USING (source_id, channel)
GROUP BY ALL
