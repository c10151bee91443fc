-- with: day_totals
WITH gas AS (
    SELECT * FROM day_totals WHERE channel = 'GDT'
), all_days AS (
    SELECT source_id,
           CAST(unnest(generate_series(min(usage_day), max(usage_day), INTERVAL 1 DAY)) AS DATE)
               AS usage_day
    FROM gas GROUP BY source_id
)
SELECT d.source_id, d.usage_day,
       round(if(a.usage_day = b.usage_day, a.total,
                a.total + (b.total - a.total) * (d.usage_day - a.usage_day)
                          / (b.usage_day - a.usage_day)), 9) AS sum_value,
       a.usage_day <> b.usage_day AS estimated
FROM all_days d
ASOF JOIN gas a ON a.source_id = d.source_id AND a.usage_day <= d.usage_day
ASOF JOIN gas b ON b.source_id = d.source_id AND b.usage_day >= d.usage_day
WHERE b.usage_day - a.usage_day <= 8
