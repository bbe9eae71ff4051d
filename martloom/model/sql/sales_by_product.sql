WITH top_regions AS (
    SELECT product_code, region AS top_region
    FROM kept_sales
    GROUP BY product_code, region
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, min(src_order)) = 1
)
SELECT product_code,
       count(transaction_id) AS total_transactions,
       @exact{units_sold} AS total_units_sold,
       @cents{@exact{gross_revenue}} AS total_gross_revenue,
       @cents{@exact{net_revenue}} AS total_net_revenue,
       @cents{@exact{unit_price} / nullif(count(unit_price), 0)} AS avg_unit_price,
       round_even(@exact{discount_pct} / nullif(count(discount_pct), 0) * 10000, 0) / 10000
           AS avg_discount_pct,
       min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date,
       string_agg(DISTINCT region, '|' ORDER BY region) AS regions_sold_in,
       top_region
FROM kept_sales JOIN top_regions USING (product_code)
GROUP BY product_code, top_region
