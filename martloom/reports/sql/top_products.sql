SELECT product_name, @exact{total_net_revenue} AS net_revenue,
       row_number() OVER (ORDER BY net_revenue DESC, product_name NULLS LAST) AS sort_no
FROM unified_products
GROUP BY product_name
QUALIFY sort_no <= 10
