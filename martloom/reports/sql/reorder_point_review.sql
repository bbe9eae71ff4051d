WITH daily AS (
    SELECT product_code, sale_date::DATE AS sale_day, sum(units_sold) AS units
    FROM sales_clean WHERE sale_date::DATE <= DATE '2025-06-30' GROUP BY ALL
), calendar AS (
    SELECT product_code,
           unnest(generate_series(first_day, DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS sale_day
    FROM (SELECT product_code, min(sale_day) AS first_day FROM daily GROUP BY product_code)
), demand AS (
    SELECT product_code, count(*) AS day_count, avg(coalesce(units, 0)) AS mean_units,
           stddev_pop(coalesce(units, 0)) AS stddev_units
    FROM calendar LEFT JOIN daily USING (product_code, sale_day)
    GROUP BY product_code
), points AS (
    SELECT product_code, sum(point) AS current_point
    FROM (SELECT product_code, max(reorder_point) AS point
          FROM inventory_clean GROUP BY product_code, warehouse)
    GROUP BY product_code
)
SELECT demand.*, 14 * mean_units + 1.645 * stddev_units * sqrt(14) AS suggested_point, current_point
FROM demand JOIN points USING (product_code)
