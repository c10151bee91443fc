-- with: complete_rows, usable_tags
-- Summer time in Brussels runs from 01:00 UTC on the last Sunday of March to that of October.
WITH switches AS (
    SELECT *, measured_at - INTERVAL 1 MICROSECOND AS moment,
           make_date(year(moment), 3, 31) AS march_end, make_date(year(moment), 10, 31) AS october_end,
           march_end - CAST(dayofweek(march_end) AS INTEGER) AS spring,
           october_end - CAST(dayofweek(october_end) AS INTEGER) AS autumn,
           moment >= spring + INTERVAL 1 HOUR AND moment < autumn + INTERVAL 1 HOUR AS summer,
           CAST(moment + to_hours(if(summer, 2, 1)) AS DATE) AS local_day
    FROM complete_rows WHERE channel = 'GDT'
)
SELECT local_day, tag_key, tag_value,
       CASE local_day WHEN spring THEN 23 WHEN autumn THEN 25 ELSE 24 END AS day_hours,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM switches JOIN usable_tags USING (source_id, channel)
GROUP BY ALL
