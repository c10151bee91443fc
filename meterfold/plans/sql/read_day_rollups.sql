-- with: tree_fields
SELECT folder[length('consolidation/day/') + 1:] AS window_end, f[1] AS tag_key, f[2] AS tag_value,
       f[3] AS sum_text, f[4] AS min_text, f[5] AS max_text, f[6] AS count_text
FROM tree_fields
WHERE starts_with(folder, 'consolidation/day/') AND f[1] = 'zipCode'
