-- SKUs for which one of the two figures for days on hand is more than twice the other.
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
), turns AS (
    SELECT *,
        ((365 * cogs * 100)::HUGEINT * 1000 // nullif(days * 100, 0)::HUGEINT * 0.001)::DECIMAL(22,2) AS annual_cogs,
        ((365 * held * 1000000)::HUGEINT * 100 // nullif(annual_cogs * 1000000, 0)::HUGEINT * 0.01)::DECIMAL(22,1)
            AS days_on_hand_calc
    FROM costs JOIN stock USING (sku_id), span
)
SELECT sku_id, category, days_on_hand_calc, days_on_hand_reported,
    if(days_on_hand_calc > 2 * days_on_hand_reported, 'understated', 'overstated') AS finding
FROM turns
WHERE days_on_hand_calc > 2 * days_on_hand_reported OR days_on_hand_reported > 2 * days_on_hand_calc
ORDER BY sku_id
