-- with: export_fields
SELECT line_id,
       CASE WHEN NOT loadable THEN 'rejected'
            WHEN array_to_string(f[5:], '') <> '' THEN 'cut'
            WHEN regexp_matches(kept_text, '[()]') THEN 'parentheses' END AS loss,
       CASE WHEN loadable THEN regexp_replace(regexp_replace(f[4], '[()]', '', 'g'),
                                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS value_read
FROM export_fields WHERE loss IS NOT NULL
