SELECT src_order, @number{raw.stock_on_hand} AS stated_on_hand,
       @number{raw.reserved_stock} AS stated_reserved, p.stock_on_hand, p.reserved_stock
FROM inventory_extract raw JOIN parsed_inventory p USING (src_order)
