SELECT grouping(category) = 1 AS all_categories, grouping(supplier) = 1 AS all_suppliers,
       grouping(is_active) = 1 AS all_states, category, supplier, is_active,
       count(DISTINCT product_code) AS total_products,
       @total{total_net_revenue} AS total_revenue,
       avg(gross_margin_pct) AS avg_gross_margin_pct,
       count(*) FILTER (any_below_reorder) AS products_below_reorder
FROM unified_products
GROUP BY CUBE (category, supplier, is_active)
HAVING count(*) > 0
