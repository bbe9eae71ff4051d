SELECT 'Unified_Products' AS table_name, count(*) AS row_count, 32::BIGINT AS column_count,
       @total{total_net_revenue} AS control_total
FROM unified_products
UNION ALL SELECT 'Sales_Transactions', count(*), 20, @total{net_revenue} FROM unified_transactions
UNION ALL SELECT 'Product_Catalog', count(*), 8, @total{unit_cost} FROM catalog_clean
UNION ALL SELECT 'Inventory_Summary', count(*), 13, @total{available_stock} FROM inventory_clean
