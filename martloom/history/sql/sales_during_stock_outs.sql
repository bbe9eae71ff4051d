SELECT o.product_code, o.warehouse, o.start_day, o.end_day, count(s.product_code) AS sales_count,
       @total{s.units_sold} AS units_sold, @total{s.net_revenue} AS net_revenue
FROM stock_out_spells o
LEFT JOIN sales_clean s
  ON s.product_code = o.product_code AND s.sale_date::DATE >= o.start_day
 AND s.sale_date::DATE < coalesce(o.end_day, DATE 'infinity')
GROUP BY ALL
