-- with: export_fields
SELECT line_id,
       CASE WHEN loadable THEN NULL WHEN coalesce(len(f), 0) < 4 THEN 'fields'
            WHEN regexp_full_match(f[4], '[()]*') THEN 'value' ELSE 'line_break' END AS problem,
       if(loadable, f[1], NULL) AS source_id, if(loadable, f[2], NULL) AS channel,
       if(loadable, f[3], NULL) AS tag_key, if(loadable, f[4], NULL) AS tag_value
FROM export_fields
