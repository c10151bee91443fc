-- with: tree_fields
WITH finished AS (
    SELECT DISTINCT folder, split_part(folder, '/', 2) AS granularity,
           split_part(folder, '/', 3) AS window_end, TRY_CAST(left(window_end, 10) AS DATE) AS closes
    FROM rollup_lines
    WHERE file_name = '_SUCCESS'
      AND regexp_full_match(folder, 'consolidation/(day|month)/\d{4}-\d\d-\d\dT00:00:00\.000\+02:00')
), numbers AS (
    SELECT *,
           list_transform(f, lambda x: CASE
               WHEN regexp_full_match(x, '[+-]?(NaN|Infinity)') THEN TRY_CAST(ltrim(x, '+') AS DOUBLE)
               WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
               THEN TRY_CAST(rtrim(x, 'fFdD') AS DOUBLE) END) AS doubles,
           CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS counter
    FROM tree_fields JOIN finished USING (folder)
    WHERE closes IS NOT NULL
), versions AS (
    SELECT DISTINCT f[1] AS tag_key, f[2] AS tag_value, 'GDT' AS channel, granularity,
           strftime(closes - if(granularity = 'day', INTERVAL 1 DAY, INTERVAL 1 MONTH),
                    '%Y-%m-%dT00:00:00.000+02:00') AS window_start,
           window_end, doubles[3] AS sum_value, doubles[4] AS min_value, doubles[5] AS max_value, counter
    FROM numbers
    WHERE doubles[3] IS NOT NULL AND doubles[4] IS NOT NULL AND doubles[5] IS NOT NULL
      AND counter IS NOT NULL
)
SELECT * FROM versions
QUALIFY count(*) OVER (PARTITION BY tag_key, tag_value, granularity, window_end) = 1
