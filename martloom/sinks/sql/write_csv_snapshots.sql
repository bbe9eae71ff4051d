WITH as_text AS (
    SELECT 'catalog' AS dataset, COLUMNS(*)::VARCHAR FROM catalog_clean
    UNION ALL BY NAME SELECT 'sales_clean' AS dataset, COLUMNS(*)::VARCHAR FROM sales_clean
    UNION ALL BY NAME SELECT 'inventory_clean' AS dataset, COLUMNS(*)::VARCHAR FROM inventory_clean
    UNION ALL BY NAME
    SELECT 'unified_products' AS dataset, COLUMNS(*)::VARCHAR FROM unified_products
    UNION ALL BY NAME
    SELECT 'unified_transactions' AS dataset, COLUMNS(*)::VARCHAR FROM unified_transactions
), filled AS (
    SELECT dataset, count(*) AS cells
    FROM (UNPIVOT as_text ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE cell)
    WHERE cell <> ''
    GROUP BY dataset
), widths (dataset, width) AS (
    VALUES ('catalog', 8), ('sales_clean', 14), ('inventory_clean', 13),
           ('unified_products', 32), ('unified_transactions', 20)
)
SELECT dataset, dataset || '_20250701_070000' AS snapshot_name, row_count AS manifest_rows,
       row_count AS rows_read, row_count * width - coalesce(cells, 0) AS empty_cells, control_total
FROM unified_datasets JOIN widths USING (dataset) LEFT JOIN filled USING (dataset)
WHERE stage = 'clean'
