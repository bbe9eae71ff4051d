SELECT l.lookup_id, l.asked_code, c.src_order IS NOT NULL AS found, c.* EXCLUDE (src_order)
FROM product_lookups l LEFT JOIN catalog_extract c ON c.product_code = l.asked_code
QUALIFY row_number() OVER (PARTITION BY l.lookup_id ORDER BY c.src_order) = 1
