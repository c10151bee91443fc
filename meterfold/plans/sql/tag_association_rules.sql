-- with: usable_tags
WITH RECURSIVE items AS (
    SELECT DISTINCT source_id, channel, tag_key || '=' || tag_value AS item FROM usable_tags
), baskets AS (
    SELECT count(DISTINCT (source_id, channel)) AS total FROM items
), held(source_id, channel, members) AS (
    SELECT DISTINCT source_id, channel, CAST([] AS VARCHAR[]) FROM items
    UNION ALL
    SELECT source_id, channel, list_append(members, item)
    FROM held JOIN items USING (source_id, channel)
    WHERE len(members) = 0 OR item > members[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY members, item)
            >= greatest((SELECT total FROM baskets), 500)
), frequent AS (
    SELECT members, count(*) AS holders FROM held GROUP BY members
), candidates AS (
    SELECT list_filter(members, lambda x: x <> then_tag) AS premise, then_tag, holders AS basket_count
    FROM (SELECT *, unnest(members) AS then_tag FROM frequent WHERE len(members) > 1)
)
SELECT array_to_string(premise, ' & ') AS if_tags, then_tag, basket_count,
       basket_count / given.holders AS confidence,
       confidence / (alone.holders / (SELECT total FROM baskets)) AS lift
FROM candidates
JOIN frequent given ON given.members = premise
JOIN frequent alone ON alone.members = [then_tag]
WHERE confidence >= 0.75
