-- What each SKU earned in the last year after goods, returns and carrying cost.
WITH movements AS (
    SELECT sku_id, order_date AS day, revenue, units_shipped FROM sales_history
    UNION ALL BY NAME
    SELECT sku_id, return_date AS day, coalesce(return_value, 0) + coalesce(handling_cost, 0) AS lost
    FROM return_history
    UNION ALL BY NAME
    SELECT sku_id, week_ending AS day, inventory_value FROM inventory_snapshot
), totals AS (
    SELECT sku_id, coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue,
        (coalesce(sum(units_shipped), 0)::BIGINT * unit_cost::DECIMAL(22,2))::DECIMAL(22,2) AS cogs,
        coalesce(sum(lost), 0)::DECIMAL(22,2) AS return_cost,
        coalesce(sum(inventory_value), 0) AS held, greatest(count(inventory_value), 1) AS readings
    FROM sku_master
    LEFT JOIN (FROM movements WHERE day BETWEEN DATE '2025-06-01' AND DATE '2026-05-30') USING (sku_id)
    GROUP BY sku_id, unit_cost
)
SELECT sku_id, revenue, cogs, return_cost,
    ((held * 100)::HUGEINT * 1000 // nullif(4 * readings * 100, 0)::HUGEINT * 0.001)::DECIMAL(22,2) AS carrying_cost,
    (revenue - cogs - return_cost - carrying_cost)::DECIMAL(22,2) AS net_contribution,
    (((revenue - cogs) * readings * 100)::HUGEINT * 100000
        // nullif(greatest(held, 0) * 100, 0)::HUGEINT * 0.00001)::DECIMAL(22,4) AS gmroi
FROM totals
