-- Sold SKUs by revenue, with the running share that splits them at 80%.
WITH sold AS (
    SELECT sku_id, category, sum(units_shipped)::BIGINT AS total_units, sum(revenue) AS revenue
    FROM sales_history JOIN sku_master USING (sku_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS running, sum(revenue) OVER () AS total
    FROM sold
    WINDOW best AS (ORDER BY revenue DESC NULLS LAST, sku_id)
)
SELECT revenue_rank, sku_id, category, total_units, revenue::DECIMAL(22,2) AS total_revenue,
    ((revenue * 100)::HUGEINT * 10000000 // nullif(total * 100, 0)::HUGEINT * 0.00001)::DECIMAL(18,4) AS pct_of_total,
    ((running * 100)::HUGEINT * 100000 // nullif(total * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2) AS cumulative_pct,
    if(total <> 0 AND sign(total) * running * 100 <= abs(total) * 80,
        'A - Vital few (top 80%)', 'B - Trivial many (bottom 20%)') AS pareto_segment
FROM ranked
ORDER BY revenue_rank
