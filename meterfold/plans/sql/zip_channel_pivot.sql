-- with: complete_rows, zip_tags
SELECT zip_code, usage_day,
       sum(sum_value) FILTER (channel = 'GDT') AS gdt_sum,
       sum(sum_value) FILTER (channel = 'ELC') AS elc_sum,
       sum(sum_value) FILTER (channel = 'WTR') AS wtr_sum,
       sum(sum_value) FILTER (channel = 'SOL') AS sol_sum
FROM complete_rows JOIN zip_tags USING (source_id, channel)
WHERE channel IN ('GDT', 'ELC', 'WTR', 'SOL')
GROUP BY ALL
