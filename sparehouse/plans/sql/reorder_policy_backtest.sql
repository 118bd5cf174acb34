-- Each standing policy run through the last 52 weeks of orders, one week per step.
WITH RECURSIVE weekly AS (
    SELECT sku.sku_id, week, sum(if(units_ordered > 0, units_ordered, 0)) AS units
    FROM (FROM sku_master, range(156) AS weeks(week)) AS sku
    LEFT JOIN sales_history AS line ON line.sku_id = sku.sku_id AND floor((order_date - DATE '2023-06-04') / 7) = week
    GROUP BY ALL
), leads AS (
    SELECT sku_id, min(lead_time_days) AS lead_days FROM sku_sourcing WHERE lead_time_days >= 0 GROUP BY ALL
), policy AS (
    SELECT sku_id, reorder_point::BIGINT AS point, reorder_qty AS lot, greatest((lead_days::BIGINT + 6) // 7, 1) AS wait
    FROM inventory_snapshot JOIN leads USING (sku_id)
    WHERE week_ending IS NOT NULL AND reorder_point >= 0 AND reorder_qty >= 1
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY week_ending DESC, snapshot_id DESC) = 1
), state(sku_id, week, stock, bought, demanded, filled) AS (
    SELECT sku_id, 104, point + lot, []::BIGINT[], 0::BIGINT, 0::BIGINT FROM policy
    UNION ALL
    SELECT sku_id, week + 1, shelf - served, list_prepend(if(lack >= 0, (lack // lot + 1) * lot, 0), bought),
        demanded + units, filled + served
    FROM (
        SELECT *, stock + coalesce(bought[wait], 0) AS shelf, least(shelf, units) AS served,
            point - (shelf - served) - coalesce(list_sum(bought[:wait - 1]), 0) AS lack
        FROM state JOIN policy USING (sku_id) JOIN weekly USING (sku_id, week)
    )
)
SELECT sku_id, demanded AS units_demanded, filled AS units_filled,
    len([x FOR x IN bought IF x > 0])::INTEGER AS purchases, stock AS ending_stock,
    100 * filled >= 97 * demanded AS meets_target
FROM state
WHERE week = 156
