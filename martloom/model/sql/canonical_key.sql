SELECT *, @code{raw_text} AS cleaned FROM raw_cells WHERE column_name = 'product_code'
