-- with: day_totals
WITH series AS (
    SELECT source_id, channel, list(total ORDER BY usage_day) AS totals,
           list(usage_day ORDER BY usage_day) AS days, count(*) AS n
    FROM day_totals WHERE channel <> 'TMP' GROUP BY ALL
), splits AS (
    SELECT source_id, channel, days[cut + 1] AS shift_day, list_avg(totals[:cut]) AS mean_before,
           list_avg(totals[cut + 1:]) AS mean_after,
           cut * (n - cut) / n * pow(mean_before - mean_after, 2) AS gain
    FROM (SELECT *, unnest(generate_series(7, n - 7)) AS cut FROM series)
    QUALIFY gain >= max(gain) OVER (PARTITION BY source_id, channel) * (1 - 1e-9)
)
SELECT * EXCLUDE (gain) FROM splits
QUALIFY shift_day = min(shift_day) OVER (PARTITION BY source_id, channel)
    AND mean_before > 0 AND mean_after > 0
    AND (mean_before > 2.5 * mean_after OR mean_after > 2.5 * mean_before)
