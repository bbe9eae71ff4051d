SELECT * FROM drop_returns QUALIFY src_order = min(src_order) OVER (PARTITION BY transaction_id)
