SELECT product_code, total_net_revenue, total_units_sold, revenue_per_unit FROM unified_products
