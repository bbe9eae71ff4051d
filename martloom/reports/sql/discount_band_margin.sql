WITH banded AS (
    SELECT *, net_revenue - unit_cost * units_sold AS margin,
           CASE WHEN discount_pct IS NULL THEN 'missing'
                WHEN discount_pct < 0 OR discount_pct > 1 THEN 'invalid'
                WHEN discount_pct = 0 THEN 'none'
                WHEN discount_pct <= 0.1 THEN 'to_10'
                WHEN discount_pct <= 0.2 THEN 'to_20'
                WHEN discount_pct <= 0.3 THEN 'to_30' ELSE 'over_30' END AS band
    FROM unified_transactions
)
SELECT category, band, count(*) AS sales_count, @total{units_sold} AS units_sold,
       @total{b.net_revenue} AS net_revenue, @total{margin} AS margin_usd,
       sum(margin) / nullif(sum(b.net_revenue) FILTER (margin IS NOT NULL), 0) * 100 AS margin_pct
FROM banded b
GROUP BY category, band
