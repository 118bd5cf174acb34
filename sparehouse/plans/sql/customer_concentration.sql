-- Buying customers by revenue, tiered at running shares of 50% and 80%.
WITH bought AS (
    SELECT customer_id, customer_name, customer_type, region,
        count(DISTINCT transaction_id) AS order_count, sum(revenue) AS revenue
    FROM sales_history JOIN customer_master USING (customer_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS running,
        nullif(sum(revenue) OVER (), 0) AS total
    FROM bought
    WINDOW best AS (ORDER BY revenue DESC NULLS LAST, customer_id)
)
SELECT revenue_rank, customer_id, customer_name, customer_type, region, order_count,
    revenue::DECIMAL(22,2) AS total_revenue,
    ((revenue * 100)::HUGEINT * 10000000 // nullif(total * 100, 0)::HUGEINT * 0.00001)::DECIMAL(18,4) AS pct_of_total,
    ((running * 100)::HUGEINT * 10000000 // nullif(total * 100, 0)::HUGEINT * 0.00001)::DECIMAL(18,4) AS cumulative_pct,
    CASE
        WHEN sign(total) * running * 100 <= abs(total) * 50 THEN 'Tier 1 - Key accounts (first 50% of revenue)'
        WHEN sign(total) * running * 100 <= abs(total) * 80 THEN 'Tier 2 - Mid accounts'
        ELSE 'Tier 3 - Long tail'
    END AS concentration_tier
FROM ranked
ORDER BY revenue_rank
