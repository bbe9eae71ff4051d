WITH recent AS (
    SELECT product_code, sum(units_sold) / 180 AS rate
    FROM sales_clean
    WHERE DATE '2025-06-30' - sale_date::DATE BETWEEN 0 AND 179
    GROUP BY product_code
)
SELECT product_code, total_available_stock, coalesce(rate, 0) AS daily_units,
       total_available_stock / nullif(rate, 0) AS cover_days
FROM unified_products LEFT JOIN recent USING (product_code)
WHERE has_inventory
