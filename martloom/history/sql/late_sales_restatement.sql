SELECT sale_year_month, strftime(received_at, '%Y-%m') AS arrival_month, count(*) AS added_sales,
       @total{net_revenue} AS added_revenue,
       sum(added_revenue) OVER (PARTITION BY sale_year_month ORDER BY arrival_month)
           AS restated_revenue
FROM kept_sales
GROUP BY sale_year_month, arrival_month
