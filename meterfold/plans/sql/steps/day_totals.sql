-- with: finite_rows
SELECT source_id, channel, usage_day, sum(sum_value) AS total FROM finite_rows GROUP BY ALL
