WITH periods AS (
    SELECT source_id, channel, tag_key, coalesce(valid_from, '-infinity') AS opens,
           coalesce(valid_until, 'infinity') AS closes
    FROM tag_history WHERE tag_key <> 'asset' AND tag_value <> 'channel' AND opens < closes
), pieces AS (
    SELECT *, lead(low) OVER (PARTITION BY source_id, channel, tag_key ORDER BY low) AS high
    FROM (SELECT DISTINCT source_id, channel, tag_key, unnest([opens, closes]) AS low FROM periods)
), counted AS (
    SELECT source_id, channel, tag_key, low, high,
           least(count(*) FILTER (opens <= low AND high <= closes), 2) AS valid
    FROM pieces JOIN periods USING (source_id, channel, tag_key)
    WHERE high IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, channel, tag_key ORDER BY low)
              - row_number() OVER (PARTITION BY source_id, channel, tag_key, valid ORDER BY low) AS run
    FROM counted
), faults AS (
    SELECT source_id, channel, tag_key, valid, min(low) AS opens, max(high) AS closes,
           row_number() OVER (PARTITION BY source_id, channel, tag_key ORDER BY opens) AS fault_no
    FROM runs WHERE valid <> 1 GROUP BY source_id, channel, tag_key, valid, run
)
SELECT f.source_id, f.channel, tag_key, CAST(fault_no AS INTEGER) AS fault_no,
       if(valid = 0, 'gap', 'overlap') AS fault,
       if(isfinite(opens), opens, NULL) AS fault_from, if(isfinite(closes), closes, NULL) AS fault_until,
       count(measured_at) AS row_count, sum(m.sum_value) FILTER (isfinite(m.sum_value)) AS sum_value
FROM faults f
LEFT JOIN daily_measurements m
       ON (f.source_id = m.source_id AND f.channel = m.channel
           AND measured_at > opens AND measured_at <= closes)
GROUP BY ALL
