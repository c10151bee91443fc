SELECT source_id, channel,
       min(tag_value) FILTER (tag_key = 'zipCode') AS zip_code,
       min(tag_value) FILTER (tag_key = 'region') AS region,
       min(tag_value) FILTER (tag_key = 'segment') AS segment,
       min(tag_value) FILTER (tag_key = 'tariff') AS tariff,
       min(tag_value) FILTER (tag_key = 'model') AS model,
       list_sort(list_distinct(list(
           CASE WHEN tag_key NOT IN ('zipCode', 'region', 'segment', 'tariff', 'model')
                THEN tag_key || '=' || tag_value END))) AS other_tags,
       count(DISTINCT (tag_key, tag_value)) FILTER (tag_value IS NOT NULL) AS tag_count
FROM source_tags GROUP BY ALL
