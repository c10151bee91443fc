-- with: april_gas_use, gas_ancestors
WITH totals AS (SELECT source_id, sum(sum_value) AS total FROM april_gas_use GROUP BY ALL)
SELECT ancestor_id AS parent_id, count(*) AS descendant_count, max(hops) AS depth,
       max(own.total) AS own_sum, sum(below.total) AS below_sum
FROM gas_ancestors
LEFT JOIN totals below USING (source_id)
LEFT JOIN totals own ON own.source_id = ancestor_id
GROUP BY ancestor_id
