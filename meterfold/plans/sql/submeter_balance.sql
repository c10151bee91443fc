-- with: day_totals, gas_links
WITH gas AS (SELECT * FROM day_totals WHERE channel = 'GDT')
SELECT parent_id, parent.usage_day, parent.total AS parent_sum, sum(child.total) AS children_sum,
       count(*) AS child_count, count(child.total) AS reporting_children
FROM gas_links
JOIN gas parent ON parent.source_id = parent_id
LEFT JOIN gas child ON child.source_id = gas_links.source_id AND child.usage_day = parent.usage_day
WHERE gas_links.source_id <> parent_id
GROUP BY parent_id, parent.usage_day, parent.total
HAVING round(children_sum, 4) > round(parent.total, 4)
