WITH uses AS (
    SELECT product_code, true AS is_sale, net_revenue FROM sales_clean
    UNION ALL BY NAME
    SELECT product_code, false AS is_sale, stock_value_usd FROM inventory_clean
), orphans AS (
    SELECT product_code, count(*) FILTER (is_sale) AS sales_rows,
           count(*) FILTER (NOT is_sale) AS inventory_rows,
           @total{net_revenue} AS net_revenue, @total{stock_value_usd} AS stock_value_usd
    FROM uses ANTI JOIN catalog_clean USING (product_code)
    WHERE product_code IS NOT NULL
    GROUP BY product_code
)
SELECT o.*,
       (SELECT min(c.product_code) FROM catalog_clean c
        WHERE replace(c.product_code, '-', '') = nullif(replace(o.product_code, '-', ''), ''))
           AS suggested_code
FROM orphans o
