SELECT src_order, received_at, transaction_id, @code{product_code} AS product_code,
       @timestamp{sale_date} AS sale_date, @strip{coalesce(region, 'Unknown')} AS region, sales_rep,
       @number{units_sold} AS units_sold, @number{unit_price} AS unit_price,
       @number{discount_pct} AS discount_pct, @number{gross_revenue} AS gross_revenue,
       @number{net_revenue} AS net_revenue, currency
FROM sales_extract
