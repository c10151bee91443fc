-- with: finite_rows
WITH totals AS (
    SELECT source_id, channel, sum(sum_value) AS total FROM finite_rows
    WHERE month_start = DATE '2016-04-01' GROUP BY ALL
), carried AS (
    SELECT * FROM source_tags SEMI JOIN totals USING (source_id, channel) WHERE tag_value IS NOT NULL
), tag_keys AS (
    SELECT channel, tag_key, count(DISTINCT tag_value) AS value_count FROM carried GROUP BY ALL
)
SELECT channel, tag_key, value_count,
       count(covered) AS covered_sources, count(*) - count(covered) AS uncovered_sources,
       sum(if(covered, total, 0)) AS covered_sum, sum(if(covered, 0, total)) AS uncovered_sum
FROM tag_keys
JOIN totals USING (channel)
LEFT JOIN (SELECT DISTINCT source_id, channel, tag_key, true AS covered FROM carried)
    USING (source_id, channel, tag_key)
GROUP BY ALL
