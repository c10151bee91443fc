-- with: dated_rows
WITH checked AS (
    SELECT *, sum_value IS NULL OR min_value IS NULL OR max_value IS NULL
                  OR reading_count IS NULL AS has_null,
           coalesce(NOT (isfinite(sum_value) AND isfinite(min_value) AND isfinite(max_value)),
                    false) AS nonfinite,
           NOT has_null AND NOT nonfinite AS sound
    FROM dated_rows
)
SELECT channel, month_start, count(*) AS row_count,
       count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (nonfinite) AS nonfinite_rows,
       count(*) FILTER (sound AND min_value > max_value) AS reversed_rows,
       count(*) FILTER (sound AND reading_count < 1) AS bad_count_rows,
       count(*) FILTER (sound AND min_value <= max_value AND reading_count >= 1
                        AND sum_value / reading_count
                            NOT BETWEEN min_value - 0.01 AND max_value + 0.01) AS bad_mean_rows,
       count(*) FILTER (NOT at_midnight) AS off_midnight_rows
FROM checked GROUP BY ALL
