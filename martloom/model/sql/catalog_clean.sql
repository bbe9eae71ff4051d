SELECT * EXCLUDE (src_order)
FROM parsed_catalog
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY src_order) = 1
