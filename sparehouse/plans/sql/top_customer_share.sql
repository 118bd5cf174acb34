-- The ten largest accounts' share of all accounts' revenue.
WITH ranked AS (
    SELECT sum(revenue) AS bought, row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, customer_id) AS place
    FROM sales_history JOIN customer_master USING (customer_id)
    GROUP BY customer_id
), totals AS (
    SELECT sum(bought) FILTER (place <= 10) AS top, sum(bought) AS total FROM ranked
)
SELECT 10 AS top_n, top::DECIMAL(22,2) AS top_revenue, total::DECIMAL(22,2) AS total_revenue,
    ((top * 100)::HUGEINT * 10000000 // nullif(total * 100, 0)::HUGEINT * 0.00001)::DECIMAL(18,4) AS cumulative_pct
FROM totals
