WITH priced AS (
    SELECT transaction_id, product_code, unit_price,
           median(unit_price) OVER product AS median_price, count(*) OVER product AS priced_sales
    FROM sales_clean
    WHERE product_code IS NOT NULL AND unit_price > 0
    WINDOW product AS (PARTITION BY product_code)
)
SELECT *, unit_price / median_price AS price_ratio
FROM priced
WHERE priced_sales >= 5 AND (price_ratio > 3 OR price_ratio < 1::DOUBLE / 3)
