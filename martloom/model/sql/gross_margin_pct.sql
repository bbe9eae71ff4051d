SELECT product_code, gross_margin_usd, total_net_revenue, gross_margin_pct FROM unified_products
