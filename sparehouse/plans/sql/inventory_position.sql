-- Each counted SKU and week under the policy of the SKU's latest snapshot.
WITH demand AS (
    SELECT sku_id,
        coalesce(sum(units_shipped) FILTER (order_date BETWEEN DATE '2025-05-31' AND DATE '2026-05-30'), 0) AS units,
        if(units > 0, units / 364, 0.05::DOUBLE) AS daily
    FROM sku_master LEFT JOIN sales_history USING (sku_id)
    GROUP BY sku_id
), counts AS (
    SELECT sku_id, week_ending, units_on_hand
    FROM stock_counts
    WHERE week_ending IS NOT NULL AND units_on_hand >= 0
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_ending ORDER BY counted_at DESC, count_id DESC) = 1
), policy AS (
    SELECT sku_id, reorder_point, reorder_qty
    FROM inventory_snapshot
    WHERE week_ending IS NOT NULL AND reorder_point IS NOT NULL AND reorder_qty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY week_ending DESC, snapshot_id DESC) = 1
)
SELECT sku_id, week_ending, units_on_hand,
    if(units_on_hand <= reorder_point, reorder_qty, 0) AS units_on_order, reorder_point, reorder_qty,
    (floor(units_on_hand / daily * 10 + 0.5) / 10)::DECIMAL(18,1) AS days_on_hand,
    (units_on_hand * unit_cost::DECIMAL(22,2))::DECIMAL(22,2) AS inventory_value, units_on_hand = 0 AS stockout_flag
FROM counts JOIN sku_master USING (sku_id) JOIN demand USING (sku_id) LEFT JOIN policy USING (sku_id)
