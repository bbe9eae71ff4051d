SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'all' END AS product_level,
       CASE grouping(sale_quarter) WHEN 0 THEN 'quarter' ELSE 'all' END AS time_level,
       category, subcategory, sale_quarter,
       count(*) AS sales_count, count(DISTINCT product_code) AS products_sold,
       @total{units_sold} AS units_sold, @total{net_revenue} AS net_revenue
FROM unified_transactions
GROUP BY ROLLUP (category, subcategory), ROLLUP (sale_quarter)
HAVING count(*) > 0
