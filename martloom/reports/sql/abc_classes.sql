WITH ranked AS (
    SELECT product_code, total_net_revenue, total_net_revenue::DECIMAL(30, 2) AS own,
           row_number() OVER best_first AS sort_no,
           sum(own) OVER best_first AS so_far, sum(own) OVER () AS whole
    FROM unified_products
    WHERE total_net_revenue > 0
    WINDOW best_first AS (ORDER BY total_net_revenue DESC, product_code)
)
SELECT product_code, total_net_revenue, sort_no, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN (so_far - own) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - own) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
