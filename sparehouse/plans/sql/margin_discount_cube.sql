-- Margin and discount in all eight groupings of category, customer type and channel.
WITH cells AS (
    SELECT grouping(category, customer_type, order_channel)::INTEGER AS level, category, customer_type, order_channel,
        count(*) AS lines, sum(revenue) AS sold, sum(revenue - units_shipped * unit_cost::DECIMAL(22,2)) AS margin,
        sum(units_shipped * coalesce(discount_pct, 0)::DECIMAL(22,4)) AS points, sum(units_shipped) AS units
    FROM sales_history JOIN sku_master USING (sku_id) LEFT JOIN customer_master USING (customer_id)
    WHERE revenue IS NOT NULL AND units_shipped > 0 AND unit_cost IS NOT NULL
    GROUP BY CUBE (category, customer_type, order_channel)
    HAVING count(*) > 0
)
SELECT level, category, customer_type, order_channel, lines,
    sold::DECIMAL(22,2) AS revenue, margin::DECIMAL(22,2) AS gross_margin,
    ((margin * 100)::HUGEINT * 100000 // nullif(sold * 100, 0)::HUGEINT * 0.001)::DECIMAL(22,2) AS margin_pct,
    ((points * 1000000)::HUGEINT * 1000 // nullif(units * 1000000, 0)::HUGEINT * 0.001)::DECIMAL(18,2)
        AS avg_discount_pct
FROM cells
