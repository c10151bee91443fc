-- with: complete_rows, zip_tags
WITH windowed AS (
    SELECT *, usage_day + unnest([0, 1, 2, 3, 4, 5, 6]) AS last_day
    FROM complete_rows JOIN zip_tags USING (source_id, channel) WHERE channel = 'GDT'
)
SELECT zip_code, last_day,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter,
       CAST(count(DISTINCT usage_day) AS INTEGER) AS day_count
FROM windowed GROUP BY ALL
