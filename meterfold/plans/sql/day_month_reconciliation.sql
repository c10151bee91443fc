-- with: april_gas, usable_tags
SELECT tag_key, tag_value, sum(sum_value) AS month_sum,
       coalesce(sum(sum_value) FILTER (at_midnight), 0) AS days_sum,
       sum(sum_value) FILTER (NOT at_midnight) AS off_sum,
       count(*) FILTER (NOT at_midnight) AS off_rows,
       count(DISTINCT source_id) FILTER (NOT at_midnight) AS off_sources
FROM april_gas JOIN usable_tags USING (source_id, channel)
GROUP BY ALL HAVING off_rows > 0
