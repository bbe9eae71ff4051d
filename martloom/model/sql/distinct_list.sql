SELECT product_code, regions_sold_in FROM sales_by_product
