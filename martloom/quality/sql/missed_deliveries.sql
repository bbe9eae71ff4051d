WITH files AS (
    SELECT 'sales' AS source, file_name, run_date FROM sales_workbooks
    UNION SELECT 'inventory', file_name, run_date FROM inventory_files
), drops AS (
    SELECT run_date FROM files UNION SELECT run_date FROM catalog_responses
), steps AS (
    SELECT source, file_name, run_date AS last_delivered,
           lead(run_date) OVER (PARTITION BY source, file_name ORDER BY run_date) AS next_delivered
    FROM files
)
SELECT steps.*, count(*) AS drops_missed
FROM steps
JOIN drops ON run_date > last_delivered AND run_date < coalesce(next_delivered, DATE 'infinity')
GROUP BY ALL
