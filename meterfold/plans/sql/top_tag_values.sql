-- with: april_gas_use, usable_tags
WITH totals AS (
    SELECT tag_key, tag_value, sum(sum_value) AS total,
           sum(sum(sum_value)) OVER (PARTITION BY tag_key) AS key_total
    FROM april_gas_use JOIN usable_tags USING (source_id, channel)
    GROUP BY tag_key, tag_value
)
SELECT tag_key,
       CAST(row_number() OVER (PARTITION BY tag_key ORDER BY round(total, 4) DESC, tag_value)
            AS INTEGER) AS place,
       tag_value, total AS sum_value, CASE WHEN key_total > 0 THEN total / key_total END AS share
FROM totals QUALIFY place <= 10
