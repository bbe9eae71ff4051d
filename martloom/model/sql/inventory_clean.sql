SELECT * EXCLUDE (src_order) FROM parsed_inventory
