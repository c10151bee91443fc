WITH spellings AS (
    SELECT tag_key, tag_value, count(DISTINCT source_id) AS source_count,
           list_transform([tag_key, tag_value], lambda x:
               trim(regexp_replace(lower(nfc_normalize(x)), '[ \t\x{00A0}]+', ' ', 'g'), ' ')) AS folded
    FROM source_tags WHERE tag_value IS NOT NULL GROUP BY tag_key, tag_value
)
SELECT tag_key, tag_value, source_count,
       first_value(tag_key) OVER best AS best_key, first_value(tag_value) OVER best AS best_value
FROM spellings
WINDOW best AS (PARTITION BY folded ORDER BY source_count DESC, tag_key, tag_value)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
