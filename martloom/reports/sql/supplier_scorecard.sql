SELECT supplier, count(*) AS products, count(*) FILTER (is_active) AS active_products,
       count(*) FILTER (any_stock_out) AS products_out,
       @total{total_net_revenue} AS net_revenue, @total{gross_margin_usd} AS margin_usd,
       sum(gross_margin_usd)
           / nullif(sum(total_net_revenue) FILTER (gross_margin_usd IS NOT NULL), 0) * 100
           AS margin_pct,
       @total{total_stock_value_usd} AS stock_value_usd,
       first(product_code ORDER BY total_net_revenue DESC, product_code)
           FILTER (total_net_revenue IS NOT NULL) AS top_product
FROM unified_products
GROUP BY supplier
