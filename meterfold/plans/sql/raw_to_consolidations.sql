-- with: loaded_april_gas, new_tags
WITH fresh AS (
    SELECT tag_key, tag_value, channel, granularity, window_start, window_end,
           sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
           CAST(sum(reading_count) AS BIGINT) AS counter
    FROM loaded_april_gas JOIN new_tags USING (source_id, channel)
    GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM consolidations
ANTI JOIN fresh USING (tag_key, tag_value, channel, granularity, window_start, window_end)
