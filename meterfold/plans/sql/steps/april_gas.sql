-- with: complete_rows
SELECT * FROM complete_rows WHERE channel = 'GDT' AND month_start = DATE '2016-04-01'
