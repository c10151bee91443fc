SELECT tag_value, granularity, window_start, window_end, sum_value, min_value, max_value, counter,
       CASE WHEN counter > 0 THEN sum_value / counter END AS mean_value
FROM consolidations
WHERE tag_key = 'zipCode' AND channel = 'GDT'
  AND window_end IN (
      SELECT strftime(closes, '%Y-%m-%dT00:00:00.000+02:00')
      FROM generate_series(DATE '2015-10-02', DATE '2016-02-01', INTERVAL 1 DAY) days(closes))
