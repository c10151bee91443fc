-- with: new_tags
SELECT source_id, channel, tag_key, tag_value FROM new_tags
