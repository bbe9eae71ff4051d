SELECT s.*, c.product_name, c.category, c.subcategory, c.supplier, c.unit_cost, c.is_active
FROM sales_clean s LEFT JOIN catalog_clean c ON c.product_code = s.product_code
