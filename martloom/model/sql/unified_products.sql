SELECT c.*, s.* EXCLUDE (product_code), i.* EXCLUDE (product_code),
       @cents{total_net_revenue / nullif(total_units_sold, 0)} AS revenue_per_unit,
       @cents{total_net_revenue - unit_cost * total_units_sold} AS gross_margin_usd,
       @cents{gross_margin_usd / nullif(total_net_revenue, 0) * 100} AS gross_margin_pct,
       @cents{total_units_sold / nullif(total_stock_on_hand, 0)} AS inventory_turnover,
       s.product_code IS NOT NULL AS has_sales,
       i.product_code IS NOT NULL AS has_inventory
FROM catalog_clean c
LEFT JOIN sales_by_product s ON s.product_code = c.product_code
LEFT JOIN inventory_by_product i ON i.product_code = c.product_code
