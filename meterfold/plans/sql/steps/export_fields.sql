SELECT line_id,
       list_transform(string_split(line_text, ','),
                      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f,
       array_to_string(f[1:4], ',') AS kept_text,
       coalesce(len(f) >= 4 AND NOT regexp_full_match(f[4], '[()]*')
                AND NOT regexp_matches(kept_text, '[\r\n]'), false) AS loadable
FROM tag_lines
