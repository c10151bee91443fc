WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, channel ORDER BY measured_at)
              - row_number() OVER (PARTITION BY source_id, channel, sum_value ORDER BY measured_at) AS run
    FROM daily_measurements
)
SELECT source_id, channel, min(measured_at) AS first_at, max(measured_at) AS last_at,
       count(*) AS row_count, sum_value AS stuck_value
FROM numbered WHERE isfinite(sum_value)
GROUP BY source_id, channel, sum_value, run HAVING count(*) >= 5
