SELECT src_order, unit_price * (1 - discount_pct) AS discounted_price,
       @cents{discounted_price} AS two_decimals,
       round_even(discounted_price * 10000, 0) / 10000 AS four_decimals
FROM typed_sales
