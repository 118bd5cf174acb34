-- The value of each category's stock on each of the last 52 Saturdays.
WITH readings AS (
    FROM inventory_snapshot
    WHERE units_on_hand IS NOT NULL AND dayname(week_ending) = 'Saturday'
        AND week_ending BETWEEN DATE '2025-06-07' AND DATE '2026-05-30'
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_ending ORDER BY snapshot_id DESC) = 1
), weeks AS (
    SELECT category, week_ending, count(*) AS skus, count(*) FILTER (units_on_hand <= 0) AS skus_without_stock,
        coalesce(sum(inventory_value), 0)::DECIMAL(22,2) AS inventory_value
    FROM readings JOIN sku_master USING (sku_id)
    GROUP BY category, week_ending
)
SELECT this.*, (this.inventory_value - earlier.inventory_value)::DECIMAL(22,2) AS value_change,
    ((this.inventory_value * 100)::HUGEINT * 10 // (4 * 52) * 0.001)::DECIMAL(22,2) AS carrying_cost
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.category IS NOT DISTINCT FROM this.category AND earlier.week_ending = this.week_ending - 7
ORDER BY this.category NULLS FIRST, this.week_ending
