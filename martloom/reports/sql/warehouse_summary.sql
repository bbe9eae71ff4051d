SELECT warehouse, count(*) AS stock_lines, count(DISTINCT product_code) AS products,
       @total{i.stock_on_hand} AS stock_on_hand, @total{available_stock} AS available_stock,
       @total{stock_value_usd} AS stock_value_usd,
       @total{i.stock_on_hand * unit_weight_kg} AS weight_kg,
       count(*) FILTER (below_reorder) AS lines_below_reorder,
       count(*) FILTER (stock_out) AS lines_out,
       count(*) FILTER (last_counted_date IS NULL OR last_counted_date < DATE '2025-05-01')
           AS lines_overdue
FROM inventory_clean i
GROUP BY warehouse
