WITH stated AS (
    SELECT * REPLACE (nullif(upper(@strip{currency}), '') AS currency) FROM sales_clean
)
SELECT sale_year_month, currency, count(*) AS sales_count, @total{net_revenue} AS net_revenue,
       currency <> 'USD' AS is_foreign
FROM stated
GROUP BY sale_year_month, currency
