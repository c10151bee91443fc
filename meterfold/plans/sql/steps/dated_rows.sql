SELECT *,
       CAST(measured_at + INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS usage_day,
       CAST(date_trunc('month', usage_day) AS DATE) AS month_start,
       CAST(measured_at AS TIME) = TIME '22:00:00' AS at_midnight
FROM daily_measurements
