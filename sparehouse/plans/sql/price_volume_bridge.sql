-- Each category's change in revenue between two years, split into four effects.
WITH years AS (
    SELECT sku_id, category,
        sum(revenue) FILTER (order_date < DATE '2025-06-01') AS r0,
        sum(revenue) FILTER (order_date >= DATE '2025-06-01') AS r1,
        (sum(units_shipped) FILTER (order_date < DATE '2025-06-01'))::BIGINT AS q0,
        (sum(units_shipped) FILTER (order_date >= DATE '2025-06-01'))::BIGINT AS q1
    FROM sales_history JOIN sku_master USING (sku_id)
    WHERE units_shipped > 0 AND revenue IS NOT NULL AND order_date BETWEEN DATE '2024-06-02' AND DATE '2026-05-30'
    GROUP BY ALL
), effects AS (
    SELECT *,
        (((q1 - q0) * r0 * 100)::HUGEINT * 1000 // nullif(q0 * 100, 0)::HUGEINT * 0.001)::DECIMAL(22,2) AS volume
    FROM years
)
SELECT category, coalesce(sum(r0), 0)::DECIMAL(22,2) AS prior_revenue,
    coalesce(sum(volume), 0)::DECIMAL(22,2) AS volume_effect,
    coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(22,2) AS price_effect,
    coalesce(sum(if(r0 IS NULL, r1, 0)), 0)::DECIMAL(22,2) AS new_sku_effect,
    coalesce(sum(if(r1 IS NULL, -r0, 0)), 0)::DECIMAL(22,2) AS lost_sku_effect,
    coalesce(sum(r1), 0)::DECIMAL(22,2) AS current_revenue
FROM effects
GROUP BY category
