WITH accepted AS (
    SELECT * FROM usable_counts
    WHERE reorder_point IS NOT NULL
    QUALIFY count_day = max(count_day) OVER (PARTITION BY product_code, warehouse ORDER BY count_id)
)
SELECT count_id, product_code, warehouse, count_day,
       CASE WHEN below_reorder THEN 'raised' ELSE 'cleared' END AS alert,
       stock_on_hand, reorder_point
FROM accepted
QUALIFY below_reorder <> lag(below_reorder, 1, false)
                         OVER (PARTITION BY product_code, warehouse ORDER BY count_id)
