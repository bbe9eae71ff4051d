WITH regions AS (SELECT region, @total{net_revenue} AS net_revenue FROM sales_clean GROUP BY region)
SELECT *, net_revenue / nullif(sum(net_revenue) OVER (), 0) AS revenue_share FROM regions
