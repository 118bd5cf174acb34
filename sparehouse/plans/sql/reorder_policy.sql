-- Every SKU's reorder point and quantity, in double arithmetic.
WITH demand AS (
    SELECT sku_id,
        coalesce(sum(units_shipped) FILTER (order_date BETWEEN DATE '2025-05-31' AND DATE '2026-05-30'), 0) AS units,
        if(units > 0, units / 364, 0.05::DOUBLE) AS daily
    FROM sku_master LEFT JOIN sales_history USING (sku_id)
    GROUP BY sku_id
), leads AS (
    SELECT sku_id, min(lead_time_days) AS lead_days FROM sku_sourcing WHERE lead_time_days >= 0 GROUP BY ALL
), policy AS (
    SELECT *, ceil(daily * lead_days + 1.88 * (daily * 0.6) * sqrt(lead_days))::BIGINT AS reorder_point,
        greatest(ceil(daily * 28), 1)::BIGINT AS reorder_qty
    FROM demand LEFT JOIN leads USING (sku_id)
)
SELECT sku_id, daily AS avg_daily_demand, lead_days AS lead_time_days, reorder_point, reorder_qty
FROM policy
