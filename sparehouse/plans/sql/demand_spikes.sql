-- Weeks more than three deviations above the mean of the thirteen before.
WITH weekly AS (
    SELECT sku.sku_id, week, sum(if(units_ordered > 0, units_ordered, 0)) AS units
    FROM (FROM sku_master, range(156) AS weeks(week)) AS sku
    LEFT JOIN sales_history AS line ON line.sku_id = sku.sku_id AND floor((order_date - DATE '2023-06-04') / 7) = week
    GROUP BY ALL
), compared AS (
    SELECT *, avg(units) OVER past AS baseline_mean, stddev_samp(units) OVER past AS baseline_stddev,
        13 * units - sum(units) OVER past AS jump,
        13 * sum(units * units) OVER past - sum(units) OVER past * sum(units) OVER past AS spread
    FROM weekly
    WINDOW past AS (PARTITION BY sku_id ORDER BY week ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
)
SELECT sku_id, DATE '2023-06-10' + 7 * week::INTEGER AS week_ending, units::BIGINT AS units,
    baseline_mean, baseline_stddev
FROM compared
WHERE week >= 13 AND units >= 10 AND jump > 0 AND 12 * jump * jump > 9 * 13 * spread
