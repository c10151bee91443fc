-- with: spelling_families, april_gas
WITH respelled AS (
    SELECT source_id, channel, coalesce(best_key, tag_key) AS tag_key,
           coalesce(best_value, tag_value) AS tag_value
    FROM source_tags LEFT JOIN spelling_families USING (tag_key, tag_value)
)
SELECT tag_key, tag_value, sum(sum_value) AS sum_value, min(min_value) AS min_value,
       max(max_value) AS max_value, CAST(sum(reading_count) AS BIGINT) AS counter
FROM april_gas JOIN respelled USING (source_id, channel)
WHERE tag_key <> 'asset' AND tag_value <> 'channel'
GROUP BY ALL
