-- with: loaded_gas, usable_tags
SELECT strftime(measured_at + INTERVAL 2 HOUR, '%Y-%m-%dT00:00:00.000+02:00') AS window_end,
       tag_key, tag_value,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM loaded_gas JOIN usable_tags USING (source_id, channel)
WHERE CAST(measured_at AS TIME) = TIME '22:00:00'
GROUP BY ALL HAVING count(line_id) > 0
