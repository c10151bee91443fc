-- with: tree_rollups
WITH gas AS (
    SELECT * FROM consolidations WHERE channel = 'GDT'
), shared AS (
    SELECT granularity, window_start, window_end FROM gas
    INTERSECT
    SELECT granularity, window_start, window_end FROM tree_rollups
), compared AS (
    SELECT granularity, window_start, window_end, tag_key, tag_value,
           CASE WHEN c.tag_key IS NULL THEN 'text_only'
                WHEN t.tag_key IS NULL THEN 'table_only'
                WHEN t.sum_value IS DISTINCT FROM c.sum_value
                     OR t.counter IS DISTINCT FROM c.counter THEN 'totals'
                WHEN [t.min_value, t.max_value] IS DISTINCT FROM [c.min_value, c.max_value]
                THEN if([t.min_value, t.max_value] IS DISTINCT FROM [c.max_value, c.min_value],
                        'extremes', 'swapped') END AS status,
           t.sum_value AS text_sum, c.sum_value AS table_sum
    FROM tree_rollups t
    FULL JOIN gas c USING (granularity, window_start, window_end, tag_key, tag_value)
)
SELECT * FROM compared SEMI JOIN shared USING (granularity, window_start, window_end)
WHERE status IS NOT NULL
