-- with: accepted_lines
WITH silences AS (
    SELECT source_id, channel, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY source_id, channel ORDER BY received_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM measurement_lines)))
               - epoch_us(silent_since) AS micros
    FROM (SELECT DISTINCT source_id, channel, received_at FROM accepted_lines)
)
SELECT * EXCLUDE (micros), micros // 1000000 AS silent_seconds
FROM silences WHERE micros > 72 * 3600000000
