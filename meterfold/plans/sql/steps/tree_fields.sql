SELECT folder,
       list_transform(string_split(rtrim(regexp_replace(line_text, '[()]', '', 'g'), ','), ','),
                      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
FROM rollup_lines
WHERE NOT regexp_matches(file_name, '^[_.]') AND len(f) >= 6
