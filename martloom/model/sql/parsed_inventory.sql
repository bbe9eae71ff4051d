WITH typed AS (
    SELECT src_order, @code{product_code} AS product_code, warehouse,
           coalesce(@number{stock_on_hand}, 0) AS stock_on_hand,
           coalesce(@number{reserved_stock}, 0) AS reserved_stock,
           @number{reorder_point} AS reorder_point, @number{reorder_qty} AS reorder_qty,
           @timestamp{last_counted_date} AS last_counted_date,
           @number{unit_weight_kg} AS unit_weight_kg, storage_zone, below_reorder,
           @number{stock_value_usd} AS stock_value_usd
    FROM inventory_extract
)
SELECT * REPLACE (coalesce(stock_on_hand < reorder_point, false) AS below_reorder),
       greatest(stock_on_hand - reserved_stock, 0) AS available_stock,
       stock_on_hand = 0 AS stock_out
FROM typed
