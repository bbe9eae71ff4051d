SELECT product_code, warehouse, supplier, reorder_point - stock_on_hand AS shortfall, reorder_qty,
       reorder_qty * unit_cost AS order_cost, reorder_qty * unit_weight_kg AS order_weight_kg
FROM parsed_inventory JOIN catalog_clean USING (product_code)
WHERE below_reorder AND is_active
QUALIFY row_number() OVER (PARTITION BY product_code, warehouse ORDER BY src_order) = 1
