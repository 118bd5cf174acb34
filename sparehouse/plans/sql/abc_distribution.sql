-- Each ABC class's share of its category's SKUs and revenue.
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
), classes AS (
    SELECT category, abc_class, total, count(*) AS sku_count, sum(revenue) AS revenue,
        sum(count(*)) OVER (PARTITION BY category) AS skus
    FROM abc
    GROUP BY category, abc_class, total
)
SELECT category, abc_class, sku_count,
    (sku_count::HUGEINT * 100000 // nullif(skus, 0) * 0.001)::DECIMAL(18,2) AS pct_of_skus,
    revenue::DECIMAL(22,2) AS class_revenue,
    ((revenue * 100)::HUGEINT * 100000 // nullif(total * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2)
        AS pct_of_category_revenue
FROM classes
ORDER BY category NULLS FIRST, abc_class
