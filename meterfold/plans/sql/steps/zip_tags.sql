SELECT source_id, channel, tag_value AS zip_code
FROM source_tags
WHERE tag_key = 'zipCode' AND tag_value IS NOT NULL
