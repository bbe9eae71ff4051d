WITH rendered AS (
    SELECT * REPLACE (
        replace(strftime(sale_date, '%Y-%m-%d %H:%M:%S'), ' 00:00:00', '') AS sale_date,
        @plain{units_sold} AS units_sold,
        @plain{unit_price} AS unit_price,
        @plain{discount_pct} AS discount_pct,
        @plain{gross_revenue} AS gross_revenue,
        @plain{net_revenue} AS net_revenue,
        @plain{unit_cost} AS unit_cost,
        sale_year::VARCHAR AS sale_year,
        CASE is_active WHEN true THEN 'True' WHEN false THEN 'False' END AS is_active)
    FROM unified_transactions
)
SELECT coalesce(COLUMNS(*), '') FROM rendered
