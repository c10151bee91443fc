-- with: april_gas_use
WITH segments AS (
    SELECT DISTINCT source_id, channel, tag_value AS segment FROM source_tags
    WHERE tag_key = 'segment' AND tag_value IS NOT NULL
), totals AS (
    SELECT segment, source_id, round(sum(sum_value), 4) AS sum_value
    FROM april_gas_use JOIN segments USING (source_id, channel) GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count,
       rank() OVER (PARTITION BY segment ORDER BY sum_value) - 1 AS lower_peers,
       100 * lower_peers / peer_count AS percentile, median(sum_value) OVER peers AS peer_median
FROM totals WINDOW peers AS (PARTITION BY segment)
