SELECT * REPLACE (if(repaired, max_value, min_value) AS min_value,
                  if(repaired, min_value, max_value) AS max_value)
FROM (
    SELECT *, coalesce(granularity = 'day' AND NOT isnan(min_value) AND NOT isnan(max_value)
                       AND min_value > max_value, false) AS repaired
    FROM consolidations
)
