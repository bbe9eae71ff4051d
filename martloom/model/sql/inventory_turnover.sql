SELECT product_code, total_units_sold, total_stock_on_hand, inventory_turnover
FROM unified_products
