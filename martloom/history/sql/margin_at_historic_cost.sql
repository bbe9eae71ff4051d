SELECT s.transaction_id, s.product_code, s.sale_date, v.version_no, v.unit_cost,
       @cents{s.net_revenue - v.unit_cost * s.units_sold} AS margin_usd
FROM sales_clean s
LEFT JOIN catalog_versions v
  ON v.product_code = s.product_code
 AND s.sale_date >= coalesce(v.valid_from, TIMESTAMP '-infinity')
 AND s.sale_date < coalesce(v.valid_to, TIMESTAMP 'infinity')
