-- with: gas_links
WITH RECURSIVE search(source_id, frontier, seen, hops) AS (
    SELECT DISTINCT source_id, [source_id], [source_id], 0 FROM gas_links
    UNION ALL
    SELECT s.source_id, list(DISTINCT parent_id), list_concat(seen, list(DISTINCT parent_id)), hops + 1
    FROM (SELECT source_id, unnest(frontier) AS reached, seen, hops FROM search) s
    JOIN gas_links ON gas_links.source_id = reached
    WHERE NOT list_contains(seen, parent_id)
    GROUP BY s.source_id, seen, hops
)
SELECT source_id, unnest(frontier) AS ancestor_id, hops FROM search WHERE hops > 0
