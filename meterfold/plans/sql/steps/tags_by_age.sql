-- with: export_fields
WITH stored AS (
    SELECT 'old' AS age, line_text FROM stored_tag_lines
    UNION ALL
    SELECT 'new', '(' || kept_text || ')' FROM export_fields WHERE loadable
), split AS (
    SELECT age,
           list_transform(string_split(rtrim(regexp_replace(line_text, '[()]', '', 'g'), ','), ','),
                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM stored
)
SELECT age, f[1] AS source_id, f[2] AS channel, f[3] AS tag_key, f[4] AS tag_value
FROM split
WHERE len(f) >= 4 AND NOT regexp_matches(f[1] || f[2] || f[3] || f[4], '[\r\n]')
  AND f[3] <> 'asset' AND f[4] <> 'channel'
