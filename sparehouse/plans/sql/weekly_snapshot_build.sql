-- Numbered snapshot rows for each counted SKU and week, under a fresh policy.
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
), counts AS (
    SELECT sku_id, week_ending, units_on_hand
    FROM stock_counts
    WHERE week_ending IS NOT NULL AND units_on_hand >= 0
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_ending ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT printf('SNP%07d', row_number() OVER (ORDER BY sku_id, week_ending) - 1) AS snapshot_id,
    week_ending, sku_id, units_on_hand,
    if(units_on_hand <= reorder_point, reorder_qty, 0) AS units_on_order, reorder_point, reorder_qty,
    (floor(units_on_hand / daily * 10 + 0.5) / 10)::DECIMAL(18,1) AS days_on_hand,
    (units_on_hand * unit_cost::DECIMAL(22,2))::DECIMAL(22,2) AS inventory_value, units_on_hand = 0 AS stockout_flag
FROM counts JOIN sku_master USING (sku_id) JOIN policy USING (sku_id)
