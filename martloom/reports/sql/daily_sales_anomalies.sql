WITH daily AS (
    SELECT region, sale_date::DATE AS sale_day, count(*) AS sales
    FROM sales_clean WHERE sale_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT region,
           unnest(generate_series(first_day + 56, (SELECT max(sale_day) FROM daily),
                                  INTERVAL 1 DAY))::DATE AS sale_day
    FROM (SELECT region, min(sale_day) AS first_day FROM daily GROUP BY region)
), compared AS (
    SELECT c.region, c.sale_day,
           coalesce(sum(d.sales) FILTER (d.sale_day = c.sale_day), 0)::BIGINT AS sales_count,
           coalesce(sum(d.sales) FILTER (d.sale_day < c.sale_day), 0)::DOUBLE / 8 AS expected_count
    FROM calendar c
    LEFT JOIN daily d
      ON d.region = c.region AND dayofweek(d.sale_day) = dayofweek(c.sale_day)
     AND d.sale_day BETWEEN c.sale_day - 56 AND c.sale_day
    GROUP BY c.region, c.sale_day
)
SELECT *, (sales_count - expected_count) / sqrt(expected_count + 1) AS deviation,
       abs(deviation) > 3 AS is_anomaly
FROM compared
