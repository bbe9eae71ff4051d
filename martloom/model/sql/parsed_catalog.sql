SELECT src_order, @code{product_code} AS product_code, product_name, category, subcategory,
       @strict_number{unit_cost} AS unit_cost, supplier, @timestamp{launch_date} AS launch_date,
       @flag{is_active} AS is_active
FROM catalog_extract
