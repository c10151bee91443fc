-- with: april_gas_use, usable_tags
WITH joined AS (
    SELECT * FROM april_gas_use JOIN usable_tags USING (source_id, channel) WHERE isfinite(max_value)
), peaks AS (
    SELECT tag_key, tag_value, max_value, source_id, measured_at FROM joined
    QUALIFY row_number() OVER (
        PARTITION BY tag_key, tag_value ORDER BY max_value DESC, measured_at, source_id) = 1
), days AS (
    SELECT tag_key, tag_value, usage_day AS peak_day, sum(sum_value) AS peak_day_sum
    FROM joined GROUP BY tag_key, tag_value, usage_day
    QUALIFY row_number() OVER (
        PARTITION BY tag_key, tag_value ORDER BY round(sum(sum_value), 4) DESC, usage_day) = 1
)
SELECT * FROM peaks JOIN days USING (tag_key, tag_value)
