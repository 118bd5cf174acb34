-- SKUs per category by their ABC class in each of two years.
WITH years(is_current, first_day) AS (
    VALUES (false, DATE '2024-06-02'), (true, DATE '2025-06-01')
), sold AS (
    SELECT sku_id, category, is_current, coalesce((
        SELECT sum(revenue) FROM sales_history AS line
        WHERE line.sku_id = sku.sku_id AND order_date BETWEEN first_day AND first_day + 363
    ), 0) AS revenue
    FROM sku_master AS sku, years
), abc AS (
    SELECT *, sum(revenue) OVER (PARTITION BY category, is_current ORDER BY revenue DESC, sku_id) AS running,
        nullif(sum(revenue) OVER (PARTITION BY category, is_current), 0) AS total,
        CASE
            WHEN sign(total) * running * 100 <= abs(total) * 80 THEN 'A'
            WHEN sign(total) * running * 100 <= abs(total) * 95 THEN 'B'
            ELSE 'C'
        END AS abc_class
    FROM sold
)
SELECT earlier.category, earlier.abc_class AS prior_class, later.abc_class AS current_class, count(*) AS sku_count,
    sum(earlier.revenue)::DECIMAL(22,2) AS prior_revenue, sum(later.revenue)::DECIMAL(22,2) AS current_revenue
FROM abc AS earlier JOIN abc AS later USING (sku_id)
WHERE later.is_current AND NOT earlier.is_current
GROUP BY ALL
