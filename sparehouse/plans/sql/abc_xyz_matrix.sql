-- SKUs and revenue in the nine combinations of ABC and XYZ class.
WITH sold AS (
    SELECT sku_id, category, coalesce(sum(revenue), 0) AS revenue
    FROM sku_master LEFT JOIN sales_history USING (sku_id)
    GROUP BY ALL
), abc AS (
    SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY revenue DESC, sku_id) AS running,
        nullif(sum(revenue) OVER (PARTITION BY category), 0) AS total,
        CASE
            WHEN sign(total) * running * 100 <= abs(total) * 80 THEN 'A'
            WHEN sign(total) * running * 100 <= abs(total) * 95 THEN 'B'
            ELSE 'C'
        END AS abc_class
    FROM sold
), periods AS (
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
), cells AS (
    SELECT abc_class, xyz_class, count(sku_id) AS sku_count, coalesce(sum(revenue), 0) AS amount,
        sum(sum(revenue)) OVER () AS everything
    FROM (FROM unnest(['A', 'B', 'C']) AS a(abc_class), unnest(['X', 'Y', 'Z']) AS x(xyz_class))
    LEFT JOIN (FROM abc JOIN xyz USING (sku_id)) USING (abc_class, xyz_class)
    GROUP BY abc_class, xyz_class
)
SELECT abc_class, xyz_class, sku_count, amount::DECIMAL(22,2) AS revenue,
    ((amount * 100)::HUGEINT * 100000 // nullif(everything * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2) AS pct_of_revenue
FROM cells
