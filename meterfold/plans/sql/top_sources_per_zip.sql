-- with: april_gas_use, zip_tags
WITH totals AS (
    SELECT zip_code, source_id, sum(sum_value) AS total,
           sum(sum(sum_value)) OVER (PARTITION BY zip_code) AS zip_sum
    FROM april_gas_use JOIN (SELECT DISTINCT * FROM zip_tags) USING (source_id, channel)
    GROUP BY zip_code, source_id
)
SELECT zip_code, CAST(row_number() OVER ranking AS INTEGER) AS place, source_id, total AS sum_value,
       zip_sum, CASE WHEN zip_sum > 0 THEN sum(total) OVER ranking / zip_sum END AS running_share
FROM totals
WINDOW ranking AS (PARTITION BY zip_code ORDER BY round(total, 4) DESC, source_id)
QUALIFY place <= 5
