-- with: april_gas
WITH own AS (
    SELECT source_id, channel, min(tag_value) FILTER (tag_key = 'region') AS own_region,
           min(tag_value) FILTER (tag_key = 'segment') AS own_segment
    FROM source_tags GROUP BY ALL
), levelled AS (
    SELECT *, unnest(['both', 'region', 'segment', 'total']) AS level
    FROM april_gas LEFT JOIN own USING (source_id, channel)
)
SELECT level,
       if(level IN ('both', 'region'), coalesce(own_region, ''), '') AS region,
       if(level IN ('both', 'segment'), coalesce(own_segment, ''), '') AS segment,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter,
       count(DISTINCT source_id) AS source_count
FROM levelled GROUP BY ALL
