WITH lines AS (
    SELECT src_order, transaction_id, coalesce(@number{units_sold} < 0, false) AS is_return,
           [product_code, sale_date, region, sales_rep, units_sold, unit_price, discount_pct,
            gross_revenue, net_revenue, currency] AS cells
    FROM sales_extract
), kept AS (
    SELECT * FROM lines SEMI JOIN kept_sales USING (src_order)
)
SELECT src_order, transaction_id, 'return' AS reason, NULL::BIGINT AS kept_src_order
FROM lines WHERE is_return
UNION ALL
SELECT l.src_order, l.transaction_id,
       CASE WHEN l.cells IS NOT DISTINCT FROM k.cells THEN 'repeat' ELSE 'conflict' END, k.src_order
FROM lines l JOIN kept k ON k.transaction_id IS NOT DISTINCT FROM l.transaction_id
WHERE NOT l.is_return AND l.src_order <> k.src_order
