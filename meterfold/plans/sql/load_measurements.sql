-- with: loaded_rows
SELECT source_id, channel, measured_at, sum_value, max_value, min_value, reading_count
FROM loaded_rows
