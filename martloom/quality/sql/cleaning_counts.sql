WITH counted AS (
    SELECT 'catalog' AS source, count(*) AS rows_before,
           (SELECT count(*) FROM catalog_clean) AS rows_after, 0::BIGINT AS returns_dropped,
           count(*) FILTER (@code{product_code} <> product_code) AS codes_changed
    FROM catalog_extract
    UNION ALL
    SELECT 'sales', count(*), (SELECT count(*) FROM sales_clean),
           count(*) FILTER (@number{units_sold} < 0),
           count(*) FILTER (@code{product_code} <> product_code)
    FROM sales_extract
    UNION ALL
    SELECT 'inventory', count(*), (SELECT count(*) FROM inventory_clean), 0,
           count(*) FILTER (@code{product_code} <> product_code)
    FROM inventory_extract
)
SELECT source, rows_before, rows_after, returns_dropped,
       rows_before - returns_dropped - rows_after AS duplicates_dropped, codes_changed
FROM counted
