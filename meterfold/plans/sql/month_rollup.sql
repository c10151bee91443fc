-- with: april_gas, usable_tags
SELECT tag_key, tag_value, channel, 'month' AS granularity,
       '2016-04-01T00:00:00.000+02:00' AS window_start,
       '2016-05-01T00:00:00.000+02:00' AS window_end,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
