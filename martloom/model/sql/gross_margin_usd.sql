SELECT product_code, total_net_revenue, unit_cost, total_units_sold, gross_margin_usd
FROM unified_products
