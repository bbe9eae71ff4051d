WITH quarters AS (
    SELECT sale_quarter, sales_rep, count(*) AS sales_count,
           count(DISTINCT product_code) AS products_sold, @exact{s.net_revenue} AS net_revenue,
           sum(s.net_revenue) FILTER (gross_revenue IS NOT NULL)
               / nullif(sum(gross_revenue) FILTER (s.net_revenue IS NOT NULL), 0) AS realized_share
    FROM sales_clean s
    WHERE sales_rep IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY sale_quarter, sales_rep
)
SELECT *, rank() OVER (PARTITION BY sale_quarter ORDER BY net_revenue DESC) AS revenue_rank
FROM quarters
