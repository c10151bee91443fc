-- with: all_entries
WITH versions AS (
    SELECT * FROM all_entries
    QUALIFY [sum_value, max_value, min_value, reading_count] IS DISTINCT FROM
            lag([sum_value, max_value, min_value, reading_count])
                OVER (PARTITION BY source_id, channel, measured_at ORDER BY line_id NULLS FIRST)
)
SELECT source_id, channel, measured_at, CAST(row_number() OVER history AS INTEGER) AS version_no,
       line_id, sum_value, max_value, min_value, reading_count,
       lead(received_at) OVER history AS replaced_at
FROM versions
WINDOW history AS (PARTITION BY source_id, channel, measured_at ORDER BY line_id NULLS FIRST)
QUALIFY count(*) OVER (PARTITION BY source_id, channel, measured_at) > 1
