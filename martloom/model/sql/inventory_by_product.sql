SELECT product_code,
       @exact{stock_on_hand} AS total_stock_on_hand,
       @exact{reserved_stock} AS total_reserved_stock,
       @exact{available_stock} AS total_available_stock,
       @cents{@exact{stock_value_usd}} AS total_stock_value_usd,
       count(DISTINCT warehouse) AS warehouse_count,
       coalesce(string_agg(DISTINCT warehouse, '|' ORDER BY warehouse), '') AS warehouses,
       bool_or(below_reorder) AS any_below_reorder,
       bool_or(stock_out) AS any_stock_out
FROM inventory_clean
WHERE product_code IS NOT NULL
GROUP BY product_code
