SELECT 'catalog' AS source, src_order, column_name, raw_text
FROM catalog_extract UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    product_code, product_name, category, subcategory, unit_cost, supplier, launch_date, is_active))
UNION ALL
SELECT 'sales', src_order, column_name, raw_text
FROM sales_extract UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    transaction_id, product_code, sale_date, region, sales_rep, units_sold, unit_price,
    discount_pct, gross_revenue, net_revenue, currency))
UNION ALL
SELECT 'inventory', src_order, column_name, raw_text
FROM inventory_extract UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    product_code, warehouse, stock_on_hand, reserved_stock, reorder_point, reorder_qty,
    last_counted_date, unit_weight_kg, storage_zone, below_reorder, stock_value_usd))
