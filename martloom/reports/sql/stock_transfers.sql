WITH balances AS (
    SELECT product_code, warehouse, (available_stock - reorder_point)::DECIMAL(30, 6) AS balance
    FROM parsed_inventory
    WHERE product_code IS NOT NULL AND warehouse IS NOT NULL AND reorder_point >= 0
    QUALIFY row_number() OVER (PARTITION BY product_code, warehouse ORDER BY src_order) = 1
), stretches AS (
    SELECT *, sum(abs(balance)) OVER (PARTITION BY product_code, sign(balance)
                                      ORDER BY abs(balance) DESC, warehouse) AS stop
    FROM balances
)
SELECT g.product_code, g.warehouse AS from_warehouse, t.warehouse AS to_warehouse,
       (least(g.stop, t.stop) - greatest(g.stop - g.balance, t.stop + t.balance))::DOUBLE AS units
FROM stretches g JOIN stretches t ON t.product_code = g.product_code
WHERE g.balance > 0 AND t.balance < 0 AND units > 0
