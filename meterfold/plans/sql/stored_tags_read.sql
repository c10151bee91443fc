-- with: old_tags
SELECT source_id, channel, tag_key, tag_value FROM old_tags
