SELECT *, @flag{raw_text} AS cleaned FROM raw_cells WHERE column_name = 'is_active'
