-- with: old_tags, new_tags
WITH changes AS (
    SELECT *, 'added' AS change FROM (FROM new_tags EXCEPT FROM old_tags)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_tags EXCEPT FROM new_tags)
), shared AS (
    SELECT source_id, channel, tag_key FROM old_tags
    INTERSECT
    SELECT source_id, channel, tag_key FROM new_tags
)
SELECT changes.*, shared.tag_key IS NOT NULL AS key_on_both_sides
FROM changes LEFT JOIN shared USING (source_id, channel, tag_key)
