SELECT product_code, product_name, category, subcategory, supplier, unit_cost, is_active
FROM catalog_clean
