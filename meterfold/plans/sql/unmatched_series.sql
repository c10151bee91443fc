-- with: dated_rows, usable_tags
WITH counts AS (
    SELECT source_id, channel, count(*) FILTER (month_start = DATE '2016-04-01') AS april_rows,
           count(tag_key) AS kept_tags, max(measured_at) AS last_measured_at
    FROM (FROM dated_rows UNION ALL BY NAME FROM usable_tags) GROUP BY ALL
)
SELECT source_id, channel,
       CASE WHEN kept_tags = 0 THEN 'untagged' WHEN last_measured_at IS NULL THEN 'never_reported'
            ELSE 'silent' END AS status,
       april_rows, kept_tags, last_measured_at
FROM counts WHERE (april_rows = 0) <> (kept_tags = 0)
