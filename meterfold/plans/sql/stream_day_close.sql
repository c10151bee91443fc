-- with: accepted_lines, zip_tags
WITH counted AS (
    SELECT * FROM accepted_lines
    WHERE channel = 'GDT' AND CAST(measured_at AS TIME) = TIME '22:00:00'
      AND received_at BETWEEN measured_at AND measured_at + INTERVAL 48 HOUR
    QUALIFY line_id = max(line_id) OVER (PARTITION BY source_id, measured_at)
)
SELECT strftime(measured_at + INTERVAL 2 HOUR, '%Y-%m-%dT00:00:00.000+02:00') AS window_end, zip_code,
       sum(sum_value) AS sum_value, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(sum(reading_count) AS BIGINT) AS counter
FROM counted JOIN zip_tags USING (source_id, channel)
GROUP BY ALL
