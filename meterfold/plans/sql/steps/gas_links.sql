SELECT DISTINCT source_id, tag_value AS parent_id
FROM source_tags
WHERE channel = 'GDT' AND tag_key = 'parent' AND tag_value IS NOT NULL
