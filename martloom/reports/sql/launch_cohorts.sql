WITH launched AS (
    SELECT product_code, launch_date,
           'Q' || quarter(launch_date) || ' ' || year(launch_date) AS launch_quarter,
           count(*) OVER (PARTITION BY launch_quarter) AS cohort_products
    FROM catalog_clean WHERE product_code IS NOT NULL AND launch_date IS NOT NULL
)
SELECT launch_quarter, date_diff('month', launch_date, sale_date) AS age_months, cohort_products,
       count(DISTINCT product_code) AS selling_products, @total{s.net_revenue} AS net_revenue,
       @total{s.net_revenue} / cohort_products AS revenue_per_product
FROM launched JOIN sales_clean s USING (product_code)
WHERE sale_date IS NOT NULL
GROUP BY launch_quarter, age_months, cohort_products
