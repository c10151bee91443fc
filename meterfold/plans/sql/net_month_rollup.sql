-- with: april_gas_use, gas_links, usable_tags
WITH totals AS (
    SELECT source_id, channel, sum(sum_value) AS total FROM april_gas_use GROUP BY ALL
), shares AS (
    SELECT parent_id, total / count(*) OVER (PARTITION BY source_id) AS share
    FROM gas_links JOIN totals USING (source_id) WHERE parent_id <> source_id
), meters AS (
    SELECT *, (SELECT coalesce(sum(share), 0) FROM shares WHERE parent_id = source_id) AS passed_on
    FROM totals
)
SELECT tag_key, tag_value, count(DISTINCT source_id) AS source_count, sum(total) AS gross_sum,
       sum(passed_on) AS passed_on_sum, sum(total - passed_on) AS net_sum
FROM meters JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
