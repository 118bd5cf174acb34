-- SKUs whose stock has not sold for half a year or exceeds a year's sales.
WITH stock AS (
    SELECT sku_id, units_on_hand
    FROM inventory_snapshot
    WHERE week_ending <= DATE '2026-05-30' AND units_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY week_ending DESC, snapshot_id DESC) = 1
), sold AS (
    SELECT sku_id, max(order_date) AS last_sale_date, sum(units_shipped) FILTER (order_date >= DATE '2025-06-01')
        AS units
    FROM sales_history
    WHERE units_shipped > 0 AND order_date <= DATE '2026-05-30'
    GROUP BY ALL
)
SELECT sku_id, if(last_sale_date >= DATE '2025-11-30', 'excess', 'dead') AS status, units_on_hand, last_sale_date,
    coalesce(units, 0)::BIGINT AS annual_units,
    if(status = 'dead', units_on_hand, units_on_hand - annual_units) AS excess_units,
    (excess_units * unit_cost)::DECIMAL(22,2) AS excess_value, (excess_value * 0.25)::DECIMAL(22,2) AS carrying_cost
FROM sku_master JOIN stock USING (sku_id) LEFT JOIN sold USING (sku_id)
WHERE units_on_hand > 0 AND (status = 'dead' OR units_on_hand > annual_units)
