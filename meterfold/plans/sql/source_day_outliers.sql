-- with: day_totals
WITH days AS (
    SELECT source_id, channel, usage_day, round(total, 6) AS day_total FROM day_totals
), medians AS (
    SELECT source_id, channel, median(day_total) AS median_total FROM days
    GROUP BY ALL HAVING count(*) >= 14
), spreads AS (
    SELECT source_id, channel, median_total, median(abs(day_total - median_total)) AS spread
    FROM days JOIN medians USING (source_id, channel) GROUP BY ALL
)
SELECT *, (day_total - median_total) / (1.4826 * spread) AS score
FROM days JOIN spreads USING (source_id, channel)
WHERE spread > 0 AND abs(score) > 5
