WITH with_gross AS (
    SELECT * REPLACE (coalesce(gross_revenue, @cents{units_sold * unit_price}) AS gross_revenue)
    FROM typed_sales
)
SELECT * REPLACE (
           coalesce(net_revenue, @cents{gross_revenue * (1 - coalesce(discount_pct, 0))})
           AS net_revenue),
       strftime(sale_date, '%Y-%m') AS sale_year_month,
       year(sale_date)::BIGINT AS sale_year,
       'Q' || quarter(sale_date) || ' ' || year(sale_date) AS sale_quarter
FROM with_gross
