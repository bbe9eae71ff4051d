SELECT product_code, any_below_reorder, any_stock_out FROM inventory_by_product
