WITH RECURSIVE uses AS (
    SELECT DISTINCT source_id, tag_value AS asset FROM source_tags
    WHERE tag_key = 'asset' AND tag_value <> ''
), ties AS (
    SELECT DISTINCT a.asset, b.asset AS other FROM uses a JOIN uses b USING (source_id)
), reach(asset, other) AS (
    SELECT * FROM ties
    UNION
    SELECT reach.asset, ties.other FROM reach JOIN ties ON ties.asset = reach.other
), installations AS (
    SELECT reach.asset, min(source_id) AS group_id, count(DISTINCT source_id) AS source_count,
           count(DISTINCT other) AS asset_count
    FROM reach JOIN uses ON uses.asset = reach.other GROUP BY reach.asset
)
SELECT DISTINCT source_id, group_id, source_count, asset_count
FROM uses JOIN installations USING (asset)
