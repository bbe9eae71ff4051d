WITH daily AS (
    SELECT * FROM usable_counts
    QUALIFY count_id = max(count_id) OVER (PARTITION BY product_code, warehouse, count_day)
)
SELECT product_code, warehouse, count_day, count_id, stock_on_hand, available_stock, reorder_point,
       stock_value_usd, below_reorder, stock_out,
       stock_on_hand - lag(stock_on_hand) OVER series AS stock_change,
       count_day - lag(count_day) OVER series AS days_since_previous
FROM daily
WINDOW series AS (PARTITION BY product_code, warehouse ORDER BY count_day)
