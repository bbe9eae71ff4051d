SELECT category, @exact{total_net_revenue} AS net_revenue,
       row_number() OVER (ORDER BY net_revenue DESC, category NULLS LAST) AS sort_no
FROM unified_products
GROUP BY category
