-- Returns against sales, by value and by units, per category and overall.
WITH movements AS (
    SELECT sku_id, revenue, units_shipped FROM sales_history
    UNION ALL BY NAME
    SELECT sku_id, return_value, units_returned, handling_cost FROM return_history
), totals AS (
    SELECT if(grouping(sku.category) = 1, '** OVERALL **', sku.category) AS category,
        grouping(sku.category) = 1 AS is_total,
        coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue,
        coalesce(sum(return_value), 0)::DECIMAL(22,2) AS return_value,
        coalesce(sum(units_shipped), 0)::BIGINT AS units_sold,
        coalesce(sum(units_returned), 0)::BIGINT AS units_returned,
        coalesce(sum(handling_cost), 0)::DECIMAL(22,2) AS total_handling_cost
    FROM sku_master AS sku LEFT JOIN movements USING (sku_id)
    GROUP BY ROLLUP (sku.category)
    HAVING count(*) > 0
)
SELECT category, is_total, revenue, return_value,
    ((return_value * 100)::HUGEINT * 100000 // nullif(revenue * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2)
        AS return_rate_value_pct,
    units_sold, units_returned,
    (units_returned::HUGEINT * 100000 // nullif(units_sold, 0) * 0.001)::DECIMAL(18,2) AS return_rate_unit_pct,
    total_handling_cost
FROM totals
ORDER BY is_total, return_rate_value_pct DESC NULLS LAST, category NULLS FIRST
