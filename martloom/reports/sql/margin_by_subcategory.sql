SELECT subcategory, avg(gross_margin_pct) AS avg_gross_margin_pct,
       count(gross_margin_pct) AS products_with_margin
FROM unified_products
GROUP BY subcategory
