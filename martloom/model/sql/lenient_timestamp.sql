SELECT *, @timestamp{raw_text} AS cleaned
FROM raw_cells
WHERE column_name IN ('launch_date', 'sale_date', 'last_counted_date')
