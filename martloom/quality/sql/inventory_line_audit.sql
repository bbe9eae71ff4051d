WITH judged AS (
    SELECT src_order, i.product_code, i.warehouse,
           @number{raw.stock_on_hand} IS NULL AS unknown_stock,
           i.stock_on_hand < 0 AS negative_stock,
           i.reserved_stock > 0 AND i.reserved_stock > i.stock_on_hand AS over_reserved,
           i.stock_out AND i.stock_value_usd > 0 AS value_without_stock,
           lower(raw.below_reorder) = CASE WHEN i.below_reorder THEN 'false' ELSE 'true' END
               AS stale_flag,
           i.product_code IS NOT NULL AND i.warehouse IS NOT NULL
               AND src_order > min(src_order) OVER (PARTITION BY i.product_code, i.warehouse)
               AS repeated_location
    FROM parsed_inventory i JOIN inventory_extract raw USING (src_order)
)
SELECT src_order, issue, product_code, warehouse
FROM judged UNPIVOT (applies FOR issue IN (unknown_stock, negative_stock, over_reserved,
                                           value_without_stock, stale_flag, repeated_location))
WHERE applies
