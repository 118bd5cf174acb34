-- Every SKU's class by its running share of its category's revenue.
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
)
SELECT sku_id, category, revenue::DECIMAL(22,2) AS total_revenue,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, sku_id) AS rank_in_category,
    ((running * 100)::HUGEINT * 10000000 // nullif(total * 100, 0)::HUGEINT * 0.00001)::DECIMAL(18,4)
        AS cumulative_pct_in_category,
    abc_class
FROM abc
ORDER BY category NULLS FIRST, rank_in_category
