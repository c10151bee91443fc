WITH split AS (
    SELECT *, list_transform(string_split(rtrim(line_text, ','), ','),
                             lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM measurement_lines
), numbers AS (
    SELECT *,
           list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+')
                                            THEN TRY_CAST(x AS BIGINT) END) AS integers,
           list_transform(f, lambda x: CASE
               WHEN regexp_full_match(x, '[+-]?(NaN|Infinity)') THEN TRY_CAST(ltrim(x, '+') AS DOUBLE)
               WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
               THEN TRY_CAST(rtrim(x, 'fFdD') AS DOUBLE) END) AS doubles
    FROM split
), judged AS (
    SELECT *,
           CASE WHEN line_text IS NULL OR len(f) < 7 THEN 'fields'
                WHEN integers[3] IS NULL OR integers[3] < epoch_ms(TIMESTAMP '1900-01-01')
                     OR integers[3] >= epoch_ms(TIMESTAMP '2200-01-01') THEN 'time'
                WHEN doubles[4] IS NULL OR doubles[5] IS NULL OR doubles[6] IS NULL THEN 'number'
                WHEN TRY_CAST(integers[7] AS INTEGER) IS NULL THEN 'count' END AS problem
    FROM numbers
)
SELECT line_id, file_name, received_at, problem,
       CASE WHEN problem IS NULL THEN f[1] END AS source_id,
       CASE WHEN problem IS NULL THEN f[2] END AS channel,
       epoch_ms(CASE WHEN problem IS NULL THEN integers[3] END) AS measured_at,
       CASE WHEN problem IS NULL THEN doubles[4] END AS sum_value,
       CASE WHEN problem IS NULL THEN doubles[5] END AS max_value,
       CASE WHEN problem IS NULL THEN doubles[6] END AS min_value,
       CASE WHEN problem IS NULL THEN integers[7] END AS reading_count
FROM judged
