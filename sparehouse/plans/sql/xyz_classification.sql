-- Every SKU's class by the variation of its demand over thirteen four-week periods.
WITH periods AS (
    SELECT sku.sku_id, number, coalesce(sum(units_ordered), 0) AS units
    FROM (FROM sku_master, range(13) AS periods(number)) AS sku
    LEFT JOIN sales_history AS line
        ON line.sku_id = sku.sku_id AND floor((order_date - DATE '2025-06-01') / 28) = number
    GROUP BY ALL
), xyz AS (
    SELECT sku_id, avg(units) AS mean_demand, stddev_samp(units) AS stddev_demand,
        sum(units) * sum(units) AS squared, 13 * (13 * sum(units * units) - squared) AS spread,
        CASE
            WHEN sum(units) > 0 AND spread <= 3 * squared THEN 'X'
            WHEN sum(units) > 0 AND spread <= 12 * squared THEN 'Y'
            ELSE 'Z'
        END AS xyz_class
    FROM periods
    GROUP BY sku_id
)
SELECT sku_id, mean_demand, stddev_demand, if(mean_demand > 0, stddev_demand / mean_demand, NULL) AS cv, xyz_class
FROM xyz
