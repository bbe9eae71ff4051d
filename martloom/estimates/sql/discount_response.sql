WITH centred AS (
    SELECT category, product_code,
           discount_pct - avg(discount_pct) OVER product AS x,
           ln(units_sold) - avg(ln(units_sold)) OVER product AS y,
           min(discount_pct) OVER product < max(discount_pct) OVER product AS varies
    FROM unified_transactions
    WHERE product_code IS NOT NULL AND units_sold > 0 AND discount_pct >= 0 AND discount_pct < 1
    WINDOW product AS (PARTITION BY product_code)
)
SELECT category, count(*) AS sales_count, count(DISTINCT product_code) AS products,
       sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS slope,
       exp(0.1 * slope) AS uplift_10
FROM centred
GROUP BY category
