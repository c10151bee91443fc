-- with: april_consolidations, april_windows
WITH outdated AS (
    SELECT * FROM consolidations SEMI JOIN april_windows USING (granularity, window_start, window_end)
    WHERE channel = 'GDT'
)
SELECT tag_key, tag_value, channel, granularity, window_start, window_end,
       CASE WHEN o.tag_key IS NULL THEN 'insert' WHEN n.tag_key IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.sum_value AS old_sum, n.sum_value, n.min_value, n.max_value, n.counter
FROM outdated o
FULL JOIN april_consolidations n
    USING (tag_key, tag_value, channel, granularity, window_start, window_end)
