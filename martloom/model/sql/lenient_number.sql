SELECT *, @number{raw_text} AS cleaned
FROM raw_cells
WHERE column_name IN ('units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'net_revenue',
                      'stock_on_hand', 'reserved_stock', 'reorder_point', 'reorder_qty',
                      'unit_weight_kg', 'stock_value_usd')
