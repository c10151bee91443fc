-- with: all_entries
SELECT * FROM all_entries
QUALIFY row_number() OVER (
    PARTITION BY source_id, channel, measured_at ORDER BY line_id DESC NULLS LAST) = 1
