SELECT src_order, stock_on_hand, reserved_stock, available_stock FROM parsed_inventory
