WITH daily AS (
    SELECT product_code, sale_date::DATE AS sale_day, @total{net_revenue} AS net_revenue
    FROM sales_clean GROUP BY ALL
)
SELECT d.product_code, d.sale_day, d.net_revenue,
       sum(e.net_revenue) FILTER (e.sale_day > d.sale_day - 7) AS revenue_7d,
       sum(e.net_revenue) AS revenue_28d, count(*) AS selling_days_28d
FROM daily d
JOIN daily e
  ON e.product_code = d.product_code AND e.sale_day BETWEEN d.sale_day - 27 AND d.sale_day
GROUP BY d.product_code, d.sale_day, d.net_revenue
