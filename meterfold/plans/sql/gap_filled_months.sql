-- with: filled_gas_days, usable_tags
SELECT tag_key, tag_value, CAST(date_trunc('month', usage_day) AS DATE) AS month_start,
       sum(if(estimated, 0, sum_value)) AS reported_sum,
       sum(if(estimated, sum_value, 0)) AS estimated_sum,
       count(*) FILTER (NOT estimated) AS reported_days,
       count(*) FILTER (estimated) AS estimated_days
FROM filled_gas_days
JOIN (SELECT * FROM usable_tags WHERE channel = 'GDT') USING (source_id)
GROUP BY ALL
