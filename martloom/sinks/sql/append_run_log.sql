SELECT * FROM run_history
UNION ALL
SELECT TIMESTAMP '2025-07-01 07:00:00',
       (SELECT count(*) FROM catalog_clean),
       (SELECT count(*) FROM sales_clean),
       (SELECT count(*) FROM inventory_clean),
       (SELECT count(*) FROM unified_products),
       (SELECT count(*) FROM unified_transactions),
       'success'
WHERE TIMESTAMP '2025-07-01 07:00:00' NOT IN (SELECT run_timestamp FROM run_history)
