-- with: parsed_lines
WITH files AS (
    SELECT file_name, count(*) AS line_count, count(problem) AS bad_lines,
           min(line_id) FILTER (problem IS NOT NULL) AS first_bad_line_id, bad_lines = 0 AS loaded
    FROM parsed_lines GROUP BY file_name
), winners AS (
    SELECT file_name, d.source_id IS NOT NULL AS known
    FROM parsed_lines p
    JOIN files USING (file_name)
    LEFT JOIN daily_measurements d USING (source_id, channel, measured_at)
    WHERE loaded
    QUALIFY line_id = max(line_id) OVER (PARTITION BY p.source_id, p.channel, p.measured_at)
)
SELECT files.*, count(*) FILTER (NOT known) AS inserted, count(*) FILTER (known) AS replaced
FROM files LEFT JOIN winners USING (file_name)
GROUP BY ALL
