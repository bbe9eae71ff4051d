SELECT *, @strict_number{raw_text} AS cleaned FROM raw_cells WHERE column_name = 'unit_cost'
