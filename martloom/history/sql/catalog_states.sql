SELECT *, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS received_at
FROM catalog_clean WHERE product_code IS NOT NULL
UNION ALL
SELECT @code{product_code}, product_name, category, subcategory, @strict_number{unit_cost},
       supplier, @timestamp{launch_date}, @flag{is_active}, revision_id, received_at
FROM catalog_revisions WHERE product_code IS NOT NULL
