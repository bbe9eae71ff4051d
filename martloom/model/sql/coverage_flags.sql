SELECT product_code, has_sales, has_inventory FROM unified_products
