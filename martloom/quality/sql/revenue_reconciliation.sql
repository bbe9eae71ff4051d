SELECT sale_year_month,
       CASE WHEN units_sold < 0 THEN 'return'
            WHEN src_order NOT IN (SELECT src_order FROM kept_sales) THEN 'duplicate'
            WHEN product_code IS NULL THEN 'no_code'
            WHEN product_code IN (SELECT product_code FROM catalog_clean) THEN 'product'
            ELSE 'unlisted' END AS bucket,
       count(*) AS row_count, @total{net_revenue} AS net_revenue
FROM parsed_sales
GROUP BY ALL
