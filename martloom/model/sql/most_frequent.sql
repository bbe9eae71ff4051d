SELECT product_code, top_region FROM sales_by_product
