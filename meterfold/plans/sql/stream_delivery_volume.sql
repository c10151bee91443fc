-- with: parsed_lines
SELECT date_trunc('hour', received_at) AS hour_start, coalesce(problem, 'accepted') AS outcome,
       count(*) AS line_count, CAST(coalesce(sum(strlen(line_text)), 0) AS BIGINT) AS byte_count
FROM parsed_lines JOIN measurement_lines USING (line_id, received_at)
GROUP BY ALL
