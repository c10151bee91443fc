-- with: usable_tags
WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY channel, tag_key, tag_value) AS sources
    FROM (SELECT DISTINCT * FROM usable_tags)
)
SELECT source_id, channel, tag_key, count(*) AS value_count,
       list(tag_value ORDER BY tag_value) AS tag_values,
       first(tag_value ORDER BY sources DESC, tag_value) AS likely_value
FROM carried GROUP BY ALL HAVING count(*) > 1
