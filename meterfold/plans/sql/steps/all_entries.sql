-- with: accepted_lines
SELECT * FROM accepted_lines
UNION ALL BY NAME
SELECT * FROM daily_measurements
