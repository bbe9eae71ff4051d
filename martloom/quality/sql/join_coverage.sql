SELECT count(*) AS products, count(*) FILTER (has_sales) AS with_sales,
       count(*) FILTER (NOT has_sales) AS catalog_only,
       count(*) FILTER (has_inventory) AS with_inventory,
       (SELECT count(*) FROM unified_transactions) AS transactions,
       (SELECT count(*) FROM sales_clean ANTI JOIN catalog_clean USING (product_code))
           AS unmatched_transactions
FROM unified_products
