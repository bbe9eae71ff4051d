SELECT src_order, stock_on_hand, reorder_point, below_reorder, stock_out FROM parsed_inventory
