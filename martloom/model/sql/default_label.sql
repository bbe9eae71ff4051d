SELECT *, @strip{coalesce(raw_text, 'Unknown')} AS cleaned
FROM raw_cells
WHERE column_name = 'region'
