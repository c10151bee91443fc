-- with: dated_rows
SELECT source_id, measured_at,
       strftime(measured_at + INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.%g+02:00') AS measured_label,
       at_midnight AS at_day_end, sum_value, max_value, min_value,
       CAST(reading_count AS BIGINT) AS reading_count
FROM dated_rows WHERE channel = 'GDT' AND month_start = DATE '2016-04-01'
