SELECT sale_year_month, @total{net_revenue} AS net_revenue
FROM sales_clean
GROUP BY sale_year_month
