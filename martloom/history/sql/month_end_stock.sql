WITH calendar AS (
    SELECT warehouse,
           unnest(generate_series(date_trunc('month', first_day),
                                  (SELECT max(count_day) FROM stock_readings),
                                  INTERVAL 1 MONTH))::DATE AS first_day
    FROM (SELECT warehouse, min(count_day) AS first_day FROM stock_readings GROUP BY warehouse)
), latest AS (
    SELECT c.first_day, r.*
    FROM calendar c
    JOIN stock_readings r ON r.warehouse = c.warehouse AND r.count_day <= last_day(c.first_day)
    QUALIFY count_day = max(count_day) OVER (PARTITION BY c.first_day, r.warehouse, product_code)
)
SELECT warehouse, strftime(first_day, '%Y-%m') AS year_month, count(*) AS products,
       count(*) FILTER (count_day < first_day) AS carried_forward,
       count(*) FILTER (stock_out) AS stock_outs,
       @total{stock_on_hand} AS stock_on_hand, @total{stock_value_usd} AS stock_value_usd
FROM latest
GROUP BY warehouse, first_day
