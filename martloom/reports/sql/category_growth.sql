WITH sold AS (
    SELECT category, date_trunc('month', sale_date) AS first_day, @total{net_revenue} AS revenue
    FROM unified_transactions WHERE sale_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT category,
           unnest(generate_series((SELECT min(first_day) FROM sold),
                                  (SELECT max(first_day) FROM sold), INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT category FROM sold)
), series AS (
    SELECT c.category, c.first_day, coalesce(s.revenue, 0) AS revenue
    FROM calendar c
    LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.first_day = c.first_day
)
SELECT category, strftime(first_day, '%Y-%m') AS sale_year_month, revenue AS net_revenue,
       revenue / nullif(lag(revenue, 1) OVER by_month, 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER by_month, 0) AS year_ratio,
       sum(revenue) OVER (PARTITION BY category, year(first_day) ORDER BY first_day) AS ytd_revenue
FROM series
WINDOW by_month AS (PARTITION BY category ORDER BY first_day)
