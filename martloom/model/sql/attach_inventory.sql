SELECT * FROM catalog_clean LEFT JOIN inventory_by_product USING (product_code)
