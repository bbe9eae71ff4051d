SELECT *
FROM parsed_sales
WHERE units_sold IS NULL OR units_sold >= 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_order) = 1
