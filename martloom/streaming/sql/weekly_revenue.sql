SELECT region, date_trunc('week', sale_date)::DATE AS week_start, count(*) AS sales_count,
       @total{units_sold} AS units_sold, @total{net_revenue} AS net_revenue
FROM sales_clean
GROUP BY ALL
