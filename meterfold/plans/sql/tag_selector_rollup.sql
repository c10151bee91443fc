-- with: complete_rows, zip_tags
WITH chosen AS (
    (SELECT source_id, channel FROM source_tags
     WHERE tag_key = 'segment' AND tag_value IN ('office', 'shop')
     INTERSECT
     SELECT source_id, channel FROM zip_tags)
    EXCEPT
    SELECT source_id, channel FROM source_tags WHERE tag_key = 'tariff' AND tag_value = 'night'
)
SELECT channel, usage_day,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter,
       count(DISTINCT source_id) AS source_count
FROM complete_rows JOIN chosen USING (source_id, channel)
GROUP BY ALL
