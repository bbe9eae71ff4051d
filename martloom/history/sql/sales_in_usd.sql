WITH quotes AS (
    SELECT nullif(upper(@strip{currency}), '') AS code, rate_date,
        arg_max(usd_per_unit, rate_id) AS quoted
    FROM exchange_rates WHERE usd_per_unit > 0 AND isfinite(usd_per_unit) GROUP BY ALL
), coded AS (
    SELECT *, nullif(upper(@strip{currency}), '') AS currency_code FROM sales_clean
)
SELECT transaction_id, product_code, sale_date, net_revenue, currency_code,
    CASE WHEN currency_code IS NULL THEN 'no_currency' WHEN currency_code = 'USD' THEN 'usd'
        WHEN sale_date IS NULL THEN 'no_date' WHEN quoted IS NULL THEN 'no_rate'
        ELSE 'converted' END AS conversion,
    rate_date, if(currency_code = 'USD', 1.0, quoted) AS usd_per_unit,
    gross_revenue * usd_per_unit AS gross_revenue_usd, net_revenue * usd_per_unit AS net_revenue_usd
FROM coded LEFT JOIN quotes ON code = currency_code AND code <> 'USD' AND rate_date <= sale_date::DATE
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY rate_date DESC) = 1
