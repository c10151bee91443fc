SELECT * FROM source_tags WHERE tag_key <> 'asset' AND tag_value <> 'channel'
