-- with: finite_rows
SELECT * FROM finite_rows WHERE channel = 'GDT' AND month_start = DATE '2016-04-01'
