SELECT product_code, warehouse_count, warehouses FROM inventory_by_product
