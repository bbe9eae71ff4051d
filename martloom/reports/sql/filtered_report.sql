WITH chosen AS (
    SELECT * FROM unified_products
    WHERE category IN ('Garden', 'Kitchen', 'Cycling')
      AND supplier IN ('Orvandel Works', 'Quillmarrow & Sons', 'Tessarune Trading')
      AND is_active
)
SELECT 'revenue_by_category' AS report, category AS label, @exact{total_net_revenue} AS figure
FROM chosen GROUP BY category
UNION ALL (
    SELECT 'top_products', product_name, @exact{total_net_revenue} AS revenue
    FROM chosen GROUP BY product_name ORDER BY revenue DESC, product_name NULLS LAST LIMIT 10
)
UNION ALL SELECT 'margin_by_subcategory', subcategory, avg(gross_margin_pct)
FROM chosen GROUP BY subcategory
UNION ALL SELECT 'scorecards', 'total_products', count(DISTINCT product_code) FROM chosen
UNION ALL SELECT 'scorecards', 'total_revenue', @total{total_net_revenue} FROM chosen
UNION ALL SELECT 'scorecards', 'avg_gross_margin_pct', avg(gross_margin_pct) FROM chosen
UNION ALL SELECT 'scorecards', 'products_below_reorder', count(*) FILTER (any_below_reorder)
FROM chosen
