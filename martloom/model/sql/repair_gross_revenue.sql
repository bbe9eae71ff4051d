SELECT src_order, p.units_sold, p.unit_price, t.gross_revenue AS stated_gross, p.gross_revenue
FROM typed_sales t JOIN parsed_sales p USING (src_order)
