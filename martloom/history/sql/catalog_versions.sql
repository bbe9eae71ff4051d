WITH states AS (
    SELECT *, row(product_name, category, subcategory, unit_cost, supplier, launch_date, is_active)
                  AS attributes
    FROM catalog_states
    QUALIFY row_number() OVER (PARTITION BY product_code, received_at ORDER BY revision_id DESC) = 1
), changed AS (
    SELECT * FROM states
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY product_code ORDER BY received_at NULLS FIRST)
)
SELECT product_code, row_number() OVER in_time AS version_no, received_at AS valid_from,
       lead(received_at) OVER in_time AS valid_to,
       product_name, category, subcategory, unit_cost, supplier, launch_date, is_active
FROM changed
WINDOW in_time AS (PARTITION BY product_code ORDER BY received_at NULLS FIRST)
