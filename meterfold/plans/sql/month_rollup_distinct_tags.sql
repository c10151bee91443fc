-- with: april_gas, usable_tags
WITH once AS (
    SELECT tag_key, tag_value,
           sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
           CAST(sum(reading_count) AS BIGINT) AS counter,
           count(DISTINCT source_id) FILTER (repeated) AS repeated_sources
    FROM april_gas
    JOIN (SELECT *, count(*) > 1 AS repeated FROM usable_tags GROUP BY ALL) USING (source_id, channel)
    GROUP BY ALL
), inflated AS (
    SELECT tag_key, tag_value, sum(sum_value) AS inflated_sum
    FROM april_gas JOIN usable_tags USING (source_id, channel) GROUP BY ALL
)
SELECT * FROM once JOIN inflated USING (tag_key, tag_value)
