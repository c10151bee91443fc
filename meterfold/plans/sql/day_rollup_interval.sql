-- with: april_gas, usable_tags
SELECT strftime(usage_day + 1, '%Y-%m-%dT00:00:00.000+02:00') AS window_end, tag_key, tag_value,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
