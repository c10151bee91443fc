-- with: april_gas, tags_by_age
WITH joined AS (
    SELECT * FROM april_gas JOIN tags_by_age USING (source_id, channel)
), changed AS (
    SELECT tag_key, tag_value, source_id FROM joined
    GROUP BY ALL HAVING count(*) FILTER (age = 'old') <> count(*) FILTER (age = 'new')
)
SELECT tag_key, tag_value, changed_sources,
       sum(sum_value) FILTER (age = 'old') AS old_sum, sum(sum_value) FILTER (age = 'new') AS new_sum,
       CAST(sum(reading_count) FILTER (age = 'old') AS BIGINT) AS old_counter,
       CAST(sum(reading_count) FILTER (age = 'new') AS BIGINT) AS new_counter
FROM joined
JOIN (SELECT tag_key, tag_value, count(*) AS changed_sources FROM changed GROUP BY ALL)
    USING (tag_key, tag_value)
GROUP BY ALL
