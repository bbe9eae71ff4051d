WITH first_returns AS (
    SELECT * FROM typed_sales
    WHERE units_sold < 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_order) = 1
), returned AS (
    SELECT product_code, count(*) AS return_count, -sum(units_sold) AS units_returned
    FROM first_returns WHERE product_code IS NOT NULL GROUP BY product_code
), sold AS (
    SELECT product_code, sum(units_sold) AS units FROM sales_clean GROUP BY product_code
)
SELECT returned.*, coalesce(units, 0) AS units_sold,
       units_returned / nullif(units, 0) AS return_ratio
FROM returned LEFT JOIN sold USING (product_code)
