SELECT * EXCLUDE (count_day)
FROM usable_counts
QUALIFY row_number() OVER (PARTITION BY product_code, warehouse
                           ORDER BY count_day DESC, count_id DESC) = 1
