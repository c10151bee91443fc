-- with: april_gas_use, zip_tags
WITH own AS (
    SELECT source_id, channel, min(zip_code) AS code FROM zip_tags WHERE zip_code <> '' GROUP BY ALL
), pooled AS (
    SELECT *, if(count(DISTINCT source_id) OVER (PARTITION BY code) >= 5, code, '') AS zip_code
    FROM april_gas_use JOIN own USING (source_id, channel)
)
SELECT zip_code, count(DISTINCT source_id) AS source_count, sum(sum_value) AS sum_value,
       sum(sum_value) / count(DISTINCT source_id) AS per_source
FROM pooled GROUP BY zip_code HAVING source_count >= 5
