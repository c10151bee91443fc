SELECT granularity, opens - INTERVAL 2 HOUR AS opens_at, closes - INTERVAL 2 HOUR AS closes_at,
       strftime(opens, '%Y-%m-%dT%H:%M:%S.%g+02:00') AS window_start,
       strftime(closes, '%Y-%m-%dT%H:%M:%S.%g+02:00') AS window_end
FROM (
    SELECT 'day' AS granularity, opens, opens + INTERVAL 1 DAY AS closes
    FROM range(TIMESTAMP '2016-04-01', TIMESTAMP '2016-05-01', INTERVAL 1 DAY) days(opens)
    UNION ALL
    SELECT 'month', TIMESTAMP '2016-04-01', TIMESTAMP '2016-05-01'
)
