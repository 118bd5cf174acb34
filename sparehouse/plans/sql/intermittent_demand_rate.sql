-- Croston's estimate, with the smoothing written out as one weight per week of demand.
WITH weekly AS (
    SELECT sku.sku_id, week, sum(if(units_ordered > 0, units_ordered, 0)) AS units
    FROM (FROM sku_master, range(156) AS weeks(week)) AS sku
    LEFT JOIN sales_history AS line ON line.sku_id = sku.sku_id AND floor((order_date - DATE '2023-06-04') / 7) = week
    GROUP BY ALL
), weighted AS (
    SELECT sku_id, units, week - lag(week, 1, -1) OVER past AS gap,
        if(row_number() OVER past = 1, 1, 0.1) * pow(0.9, count(*) OVER (PARTITION BY sku_id) - row_number() OVER past)
            AS weight
    FROM weekly
    WHERE units > 0
    WINDOW past AS (PARTITION BY sku_id ORDER BY week)
)
SELECT sku_id, count(units)::INTEGER AS demand_weeks, sum(weight * units) AS smoothed_size,
    sum(weight * gap) AS smoothed_interval, coalesce(smoothed_size / smoothed_interval, 0) AS weekly_rate
FROM sku_master LEFT JOIN weighted USING (sku_id)
GROUP BY sku_id
