SELECT * EXCLUDE (received_at)
FROM catalog_states
QUALIFY row_number() OVER (PARTITION BY product_code
                           ORDER BY received_at DESC NULLS LAST, revision_id DESC) = 1
