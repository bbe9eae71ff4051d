SELECT src_order, p.gross_revenue, p.discount_pct, t.net_revenue AS stated_net, p.net_revenue
FROM typed_sales t JOIN parsed_sales p USING (src_order)
