-- Every SKU's average daily shipped units of the last 52 weeks.
WITH demand AS (
    SELECT sku_id,
        coalesce(sum(units_shipped) FILTER (order_date BETWEEN DATE '2025-05-31' AND DATE '2026-05-30'), 0) AS units,
        if(units > 0, units / 364, 0.05::DOUBLE) AS daily
    FROM sku_master LEFT JOIN sales_history USING (sku_id)
    GROUP BY sku_id
)
SELECT sku_id, units::BIGINT AS units_shipped, daily AS avg_daily_demand
FROM demand
