-- with: export_fields
WITH exported AS (
    SELECT DISTINCT f[1] AS source_id, f[2] AS channel, f[3] AS tag_key, f[4] AS tag_value,
                    TIMESTAMP '2016-06-06 22:00:00' AS listed_at
    FROM export_fields WHERE loadable
), judged AS (
    SELECT *, TIMESTAMP '2016-06-06 22:00:00' AS taken_at,
           coalesce(valid_from <= taken_at, true) AND coalesce(taken_at < valid_until, true) AS holds
    FROM tag_history
)
SELECT source_id, channel, tag_key, tag_value, valid_from,
       if(holds AND listed_at IS NULL, taken_at, valid_until) AS valid_until
FROM judged LEFT JOIN exported USING (source_id, channel, tag_key, tag_value)
UNION ALL
SELECT *, NULL
FROM exported ANTI JOIN (FROM judged WHERE holds) USING (source_id, channel, tag_key, tag_value)
