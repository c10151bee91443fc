-- with: dated_rows
WITH expected AS (
    SELECT source_id, channel,
           CAST(unnest(generate_series(min(usage_day), DATE '2016-05-15', INTERVAL 1 DAY)) AS DATE)
               AS usage_day
    FROM dated_rows GROUP BY source_id, channel
), missing AS (
    SELECT *, usage_day - CAST(row_number() OVER (PARTITION BY source_id, channel ORDER BY usage_day)
                               AS INTEGER) AS run
    FROM expected ANTI JOIN dated_rows USING (source_id, channel, usage_day)
)
SELECT source_id, channel, min(usage_day) AS first_day, max(usage_day) AS last_day,
       CAST(count(*) AS INTEGER) AS day_count, max(usage_day) = DATE '2016-05-15' AS ongoing
FROM missing GROUP BY source_id, channel, run
