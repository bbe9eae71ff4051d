WITH last_sales AS (
    SELECT product_code, max(sale_date::DATE) AS last_sold_day
    FROM sales_clean
    WHERE units_sold > 0 AND sale_date::DATE <= DATE '2025-06-30'
    GROUP BY product_code
)
SELECT product_code, is_active, total_stock_on_hand, total_stock_value_usd, last_sold_day,
       DATE '2025-06-30' - last_sold_day AS idle_days
FROM unified_products LEFT JOIN last_sales USING (product_code)
WHERE total_stock_on_hand > 0 AND (idle_days IS NULL OR idle_days >= 180)
