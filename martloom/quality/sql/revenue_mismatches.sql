SELECT transaction_id, product_code,
       gross_revenue, @cents{units_sold * unit_price} AS expected_gross,
       net_revenue, @cents{gross_revenue * (1 - discount_pct)} AS expected_net,
       coalesce(abs(gross_revenue - expected_gross) > 0.015, false) AS gross_wrong,
       coalesce(abs(net_revenue - expected_net) > 0.015, false) AS net_wrong
FROM sales_clean
WHERE gross_wrong OR net_wrong
