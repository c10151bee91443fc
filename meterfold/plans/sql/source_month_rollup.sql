-- with: complete_rows
SELECT source_id, channel, month_start,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter,
       count(*) AS row_count, CAST(count(DISTINCT usage_day) AS INTEGER) AS day_count
FROM complete_rows GROUP BY ALL
