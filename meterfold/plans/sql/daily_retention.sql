-- with: complete_rows
SELECT source_id, channel, month_start + INTERVAL 1 MONTH - INTERVAL 2 HOUR AS measured_at,
       sum(sum_value) AS sum_value, max(max_value) AS max_value, min(min_value) AS min_value,
       CAST(sum(reading_count) AS BIGINT) AS reading_count, true AS compacted
FROM complete_rows WHERE month_start < DATE '2016-04-01'
GROUP BY source_id, channel, month_start
UNION ALL
SELECT source_id, channel, measured_at, sum_value, max_value, min_value, reading_count, false
FROM dated_rows WHERE month_start >= DATE '2016-04-01'
