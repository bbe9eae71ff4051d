SELECT 'raw' AS stage, 'catalog' AS dataset, count(*) AS row_count, NULL::DOUBLE AS control_total
FROM catalog_extract
UNION ALL SELECT 'raw', 'sales', count(*), NULL FROM sales_extract
UNION ALL SELECT 'raw', 'inventory', count(*), NULL FROM inventory_extract
UNION ALL SELECT 'clean', 'catalog', count(*), @total{unit_cost} FROM catalog_clean
UNION ALL SELECT 'clean', 'sales_clean', count(*), @total{net_revenue} FROM sales_clean
UNION ALL SELECT 'clean', 'inventory_clean', count(*), @total{available_stock} FROM inventory_clean
UNION ALL SELECT 'clean', 'unified_products', count(*), @total{total_net_revenue}
FROM unified_products
UNION ALL SELECT 'clean', 'unified_transactions', count(*), @total{gross_revenue}
FROM unified_transactions
