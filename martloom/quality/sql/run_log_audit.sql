WITH logged AS (
    SELECT *, run_timestamp::DATE AS logged_day,
        run_timestamp = max(run_timestamp) OVER (PARTITION BY run_timestamp::DATE) AS is_last
    FROM run_history WHERE status = 'success'
), daily AS (
    SELECT logged_day, count(DISTINCT run_timestamp) AS runs,
        max(catalog_rows) FILTER (is_last) AS catalog_rows,
        max(sales_rows) FILTER (is_last) AS sales_rows,
        max(inventory_rows) FILTER (is_last) AS inventory_rows
    FROM logged GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(logged_day), max(logged_day), INTERVAL 1 DAY))::DATE AS run_day
    FROM daily
), compared AS (
    SELECT run_day, coalesce(own.runs, 0) AS runs, own.catalog_rows, own.sales_rows,
        own.inventory_rows, median(past.catalog_rows) AS usual_catalog_rows,
        median(past.sales_rows) AS usual_sales_rows,
        median(past.inventory_rows) AS usual_inventory_rows
    FROM calendar
    LEFT JOIN daily own ON own.logged_day = run_day
    LEFT JOIN daily past ON run_day - past.logged_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *,
    CASE WHEN runs = 0 THEN 'missed' WHEN usual_sales_rows IS NULL THEN 'no_baseline'
        WHEN 5 * abs(catalog_rows - usual_catalog_rows) > usual_catalog_rows
            OR 5 * abs(sales_rows - usual_sales_rows) > usual_sales_rows
            OR 5 * abs(inventory_rows - usual_inventory_rows) > usual_inventory_rows THEN 'suspect'
        ELSE 'ok' END AS verdict
FROM compared
