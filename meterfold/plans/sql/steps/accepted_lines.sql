-- with: parsed_lines
SELECT * EXCLUDE (problem) FROM parsed_lines WHERE problem IS NULL
