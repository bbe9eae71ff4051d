SELECT count(DISTINCT product_code) AS total_products,
       @total{total_net_revenue} AS total_revenue,
       avg(gross_margin_pct) AS avg_gross_margin_pct,
       count(*) FILTER (any_below_reorder) AS products_below_reorder
FROM unified_products
