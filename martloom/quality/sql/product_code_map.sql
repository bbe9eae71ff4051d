WITH spelled AS (
    SELECT source, raw_code, @code{raw_code} AS product_code, count(*) AS row_count
    FROM (SELECT 'catalog' AS source, product_code AS raw_code FROM catalog_extract
          UNION ALL SELECT 'sales', product_code FROM sales_extract
          UNION ALL SELECT 'inventory', product_code FROM inventory_extract)
    WHERE raw_code IS NOT NULL
    GROUP BY source, raw_code
)
SELECT s.*, c.product_code IS NOT NULL AS is_listed,
       count(DISTINCT raw_code) OVER (PARTITION BY s.product_code) AS spellings
FROM spelled s LEFT JOIN catalog_clean c ON c.product_code = s.product_code
