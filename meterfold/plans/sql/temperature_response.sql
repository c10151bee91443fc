-- with: day_totals, day_cold
WITH fits AS (
    SELECT source_id, CAST(count(*) AS INTEGER) AS day_count, avg(total) AS mean_total,
           avg(cold) AS mean_cold, count(DISTINCT total) > 1 AS varies,
           if(varies, covar_pop(total, cold) / var_pop(cold), 0) AS use_per_degree,
           if(varies, pow(corr(total, cold), 2), NULL) AS r_squared
    FROM day_totals JOIN day_cold USING (usage_day) WHERE channel = 'GDT'
    GROUP BY source_id HAVING count(*) >= 14 AND count(DISTINCT cold) > 1
)
SELECT source_id, day_count, mean_total - use_per_degree * mean_cold AS base_use, use_per_degree,
       r_squared
FROM fits
