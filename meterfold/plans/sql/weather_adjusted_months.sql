-- with: day_totals, day_cold, zip_tags
WITH days AS (
    SELECT *, cold - (SELECT avg(cold) FROM day_cold) AS extra_cold
    FROM day_totals LEFT JOIN day_cold USING (usage_day) WHERE channel = 'GDT'
), slopes AS (
    SELECT source_id, greatest(covar_pop(total, cold) / var_pop(cold), 0) AS slope
    FROM days GROUP BY source_id HAVING count(cold) >= 14 AND count(DISTINCT cold) > 1
)
SELECT zip_code, CAST(date_trunc('month', usage_day) AS DATE) AS month_start,
       count(DISTINCT source_id) AS source_count, sum(total) AS sum_value,
       sum(total - coalesce(slope * extra_cold, 0)) AS adjusted_sum
FROM days
LEFT JOIN slopes USING (source_id)
JOIN zip_tags USING (source_id, channel)
GROUP BY ALL
