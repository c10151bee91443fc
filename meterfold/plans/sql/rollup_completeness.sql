-- with: april_gas, zip_tags
WITH expected AS (
    SELECT *, CAST(unnest(range(DATE '2016-04-01', DATE '2016-05-01', INTERVAL 1 DAY)) AS DATE)
                  AS usage_day
    FROM (SELECT DISTINCT * FROM zip_tags WHERE channel = 'GDT')
)
SELECT zip_code, usage_day, count(*) AS expected_sources, count(measured_at) AS reported_sources,
       count(measured_at) / count(*) AS completeness
FROM expected LEFT JOIN (FROM april_gas WHERE at_midnight) USING (source_id, usage_day)
GROUP BY ALL
