-- A purchase from the quickest supplier for each SKU at or below its reorder point.
WITH stock AS (
    SELECT *, units_on_hand::BIGINT + coalesce(units_on_order, 0) AS stock_position
    FROM inventory_snapshot
    WHERE week_ending IS NOT NULL AND units_on_hand IS NOT NULL AND reorder_point IS NOT NULL
        AND reorder_qty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY week_ending DESC, snapshot_id DESC) = 1
), quickest AS (
    SELECT offer.*, min_order_qty
    FROM sku_sourcing AS offer JOIN supplier_master USING (supplier_id)
    WHERE offer.lead_time_days >= 0
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY offer.lead_time_days, supplier_id) = 1
)
SELECT sku_id, stock_position, supplier_id, lead_time_days, greatest(1, reorder_qty, min_order_qty) AS order_qty,
    (order_qty * unit_cost::DECIMAL(22,2))::DECIMAL(22,2) AS order_value, week_ending + lead_time_days AS expected_date
FROM sku_master JOIN stock USING (sku_id) LEFT JOIN quickest USING (sku_id)
WHERE stock_position <= reorder_point
