-- Yearly cost of goods, turns and days on hand of every SKU.
WITH span AS (
    SELECT max(order_date) - min(order_date) + 1 AS days FROM sales_history
), costs AS (
    SELECT sku_id, category, coalesce(sum(units_shipped * unit_cost::DECIMAL(22,2)), 0) AS cogs
    FROM sku_master LEFT JOIN sales_history USING (sku_id)
    GROUP BY ALL
), stock AS (
    SELECT sku_id,
        ((sum(inventory_value) * 100)::HUGEINT * 10000000
            // nullif(count(inventory_value) * 100, 0)::HUGEINT * 0.0000001)::DECIMAL(22,6) AS held,
        ((sum(days_on_hand) * 100)::HUGEINT * 100 // nullif(count(days_on_hand) * 100,
            0)::HUGEINT * 0.01)::DECIMAL(18,1) AS days_on_hand_reported
    FROM inventory_snapshot
    GROUP BY sku_id
)
SELECT sku_id, category,
    ((365 * cogs * 100)::HUGEINT * 1000 // nullif(days * 100, 0)::HUGEINT * 0.001)::DECIMAL(22,2) AS annual_cogs,
    held AS avg_inventory_value,
    ((annual_cogs * 1000000)::HUGEINT * 1000 // nullif(held * 1000000, 0)::HUGEINT * 0.001)::DECIMAL(22,2)
        AS inventory_turns,
    ((365 * held * 1000000)::HUGEINT * 100 // nullif(annual_cogs * 1000000, 0)::HUGEINT * 0.01)::DECIMAL(22,1)
        AS days_on_hand_calc,
    days_on_hand_reported
FROM costs LEFT JOIN stock USING (sku_id), span
ORDER BY inventory_turns DESC NULLS LAST, sku_id
