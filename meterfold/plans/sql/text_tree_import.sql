-- with: tree_rollups
SELECT t.*, c.tag_key IS NULL AS inserted
FROM tree_rollups t
LEFT JOIN consolidations c USING (tag_key, tag_value, channel, granularity, window_start, window_end)
