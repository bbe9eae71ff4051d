SELECT * FROM catalog_clean LEFT JOIN sales_by_product USING (product_code)
