WITH bounds AS (
    SELECT request_id, side,
           regexp_extract(text, '(Z|[+-]\d\d:\d\d)$') AS written,
           if(written IN ('+00:00', '-00:00'), 'Z', written) AS zone,
           if(zone = 'Z', 0, TRY_CAST(zone[1] || '1' AS INTEGER)
              * (TRY_CAST(zone[2:3] AS INTEGER) * 60 + TRY_CAST(zone[5:6] AS INTEGER))) AS minutes,
           TRY_CAST(left(text, length(text) - length(written)) AS TIMESTAMP) AS clock,
           clock - to_minutes(minutes) AS instant
    FROM (UNPIVOT run_requests ON start_text, end_text INTO NAME side VALUE text)
    WHERE regexp_full_match(
              text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)')
      AND abs(minutes) <= 18 * 60
), judged AS (
    SELECT r.request_id, granularity, channel, s AS opening, e AS closing,
           CASE WHEN coalesce(granularity, '') NOT IN ('day', 'month') THEN 'granularity'
                WHEN channel IS NULL THEN 'channel'
                WHEN s.instant IS NULL OR e.instant IS NULL THEN 'bound'
                WHEN e.instant <= s.instant THEN 'order' END AS problem
    FROM run_requests r
    LEFT JOIN bounds s ON s.request_id = r.request_id AND s.side = 'start_text'
    LEFT JOIN bounds e ON e.request_id = r.request_id AND e.side = 'end_text'
), days AS (
    SELECT *, unnest(range(opening.instant, closing.instant, INTERVAL 24 HOUR)) AS opens_at
    FROM judged WHERE problem IS NULL AND granularity = 'day'
)
SELECT request_id, granularity, channel, closing.instant AS end_at,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY opens_at) AS INTEGER) AS window_no,
       opens_at, opens_at + INTERVAL 24 HOUR AS closes_at,
       strftime(opens_at + to_minutes(opening.minutes), '%Y-%m-%dT%H:%M:%S.%g')
           || opening.zone AS window_start,
       strftime(closes_at + to_minutes(opening.minutes), '%Y-%m-%dT%H:%M:%S.%g')
           || opening.zone AS window_end
FROM days
UNION ALL BY NAME
SELECT request_id, granularity, channel, closing.instant AS end_at, 1 AS window_no,
       opening.instant AS opens_at, closing.instant AS closes_at,
       strftime(opening.clock, '%Y-%m-%dT%H:%M:%S.%g') || opening.zone AS window_start,
       strftime(closing.clock, '%Y-%m-%dT%H:%M:%S.%g') || closing.zone AS window_end
FROM judged WHERE problem IS NULL AND granularity = 'month'
UNION ALL BY NAME
SELECT request_id, 0 AS window_no, problem FROM judged WHERE problem IS NOT NULL
