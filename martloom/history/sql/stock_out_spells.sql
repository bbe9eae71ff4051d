WITH ended AS (
    SELECT *, min(count_day) FILTER (NOT stock_out)
                  OVER (PARTITION BY product_code, warehouse ORDER BY count_day DESC) AS end_day
    FROM stock_readings
)
SELECT product_code, warehouse, min(count_day) AS start_day, end_day, count(*) AS readings,
       end_day - min(count_day) AS days_out
FROM ended
WHERE stock_out
GROUP BY product_code, warehouse, end_day
