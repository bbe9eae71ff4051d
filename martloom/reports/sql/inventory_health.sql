SELECT product_code, product_name, category, total_stock_on_hand, total_available_stock,
       any_below_reorder, any_stock_out, inventory_turnover
FROM unified_products
