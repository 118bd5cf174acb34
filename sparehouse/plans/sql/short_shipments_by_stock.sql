-- Shortfalls per category and stock state last recorded before the order.
WITH readings AS (
    FROM inventory_snapshot
    WHERE week_ending IS NOT NULL AND units_on_hand IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY sku_id, week_ending)
), lines AS (
    SELECT line.*, greatest(units_ordered - units_shipped, 0) AS shortfall,
        CASE
            WHEN week_ending IS NULL OR order_date - week_ending > 14 THEN 'unknown'
            WHEN units_on_hand <= 0 THEN 'out'
            WHEN units_on_hand <= reorder_point THEN 'low'
            ELSE 'ok'
        END AS stock_state
    FROM sales_history AS line ASOF LEFT JOIN readings ON line.sku_id = readings.sku_id AND order_date > week_ending
    WHERE order_date IS NOT NULL AND units_ordered > 0 AND units_shipped >= 0
)
SELECT category, stock_state, count(*) AS lines, count(*) FILTER (shortfall > 0) AS short_lines,
    sum(units_ordered)::BIGINT AS units_ordered, sum(shortfall)::BIGINT AS units_short,
    coalesce(sum(shortfall * unit_price::DECIMAL(22,2)), 0)::DECIMAL(22,2) AS lost_revenue
FROM lines JOIN sku_master USING (sku_id)
GROUP BY ALL
