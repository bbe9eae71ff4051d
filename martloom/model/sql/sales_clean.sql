SELECT * EXCLUDE (src_order, received_at) FROM kept_sales
