-- The lines and revenue that each revenue report counts, and those that it leaves out.
WITH judged AS (
    SELECT revenue,
        CASE
            WHEN sku.sku_id IS NULL THEN 'unknown_sku'
            WHEN category IS NULL THEN 'no_category'
            WHEN order_date IS NULL THEN 'no_order_date'
            ELSE 'counted'
        END AS revenue_trend_yoy,
        if(sku.sku_id IS NULL, 'unknown_sku', 'counted') AS sku_pareto,
        if(account.customer_id IS NULL, 'unknown_customer', 'counted') AS customer_concentration,
        CASE
            WHEN state.state_code IS NULL THEN 'unknown_state' WHEN state.region IS NULL THEN 'no_region' ELSE 'counted'
        END AS regional_penetration
    FROM sales_history AS line
    LEFT JOIN sku_master AS sku ON sku.sku_id = line.sku_id
    LEFT JOIN customer_master AS account ON account.customer_id = line.customer_id
    LEFT JOIN location_master AS state ON state.state_code = line.state_code
)
SELECT report, outcome, count(*) AS lines, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue
FROM judged
UNPIVOT (outcome FOR report IN (revenue_trend_yoy, sku_pareto, customer_concentration, regional_penetration))
GROUP BY report, outcome
ORDER BY report, outcome
