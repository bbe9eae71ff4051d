SELECT 'revenue_by_category' AS report, count(*) AS row_count, @total{net_revenue} AS control_total
FROM revenue_by_category
UNION ALL SELECT 'top_products', count(*), @total{net_revenue} FROM top_products
UNION ALL SELECT 'margin_by_subcategory', count(*), @total{avg_gross_margin_pct}
FROM margin_by_subcategory
UNION ALL SELECT 'monthly_revenue', count(*), @total{net_revenue} FROM monthly_revenue
UNION ALL SELECT 'revenue_by_region', count(*), @total{net_revenue} FROM revenue_by_region
UNION ALL SELECT 'inventory_health', count(*), @total{total_available_stock} FROM inventory_health
UNION ALL SELECT 'scorecards', count(*), @total{total_revenue} FROM scorecards
