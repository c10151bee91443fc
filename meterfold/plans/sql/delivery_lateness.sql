-- with: accepted_lines
WITH firsts AS (
    SELECT channel, CAST(min(received_at) AS DATE) AS received_day, count(*) AS lines,
           epoch_us(min(received_at)) - epoch_us(measured_at) AS micros
    FROM accepted_lines GROUP BY source_id, channel, measured_at
)
SELECT channel, received_day, count(*) AS key_count,
       count(*) FILTER (micros < 0) AS early,
       count(*) FILTER (micros BETWEEN 0 AND 24 * 3600000000) AS within_day,
       count(*) FILTER (micros > 24 * 3600000000 AND micros <= 168 * 3600000000) AS within_week,
       count(*) FILTER (micros > 168 * 3600000000) AS later,
       count(*) FILTER (lines > 1) AS resent,
       CAST(floor(max(micros) / 1e6) AS BIGINT) AS max_delay_seconds
FROM firsts GROUP BY ALL
