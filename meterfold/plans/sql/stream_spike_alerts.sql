-- with: accepted_lines
SELECT line_id, source_id, channel, measured_at, max_value, max(max_value) OVER recent AS recent_max
FROM accepted_lines WHERE isfinite(max_value)
WINDOW recent AS (
    PARTITION BY source_id, channel ORDER BY line_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 7 AND recent_max > 0 AND max_value > 2 * recent_max
