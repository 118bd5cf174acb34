-- Monthly revenue per category less that month's returns, with a year-to-date total.
WITH movements AS (
    SELECT sku_id, order_date AS day, revenue FROM sales_history
    UNION ALL BY NAME
    SELECT sku_id, return_date AS day, return_value, handling_cost FROM return_history
), months AS (
    SELECT category, date_trunc('month', day)::DATE AS month_start,
        coalesce(sum(revenue), 0)::DECIMAL(22,2) AS gross_revenue,
        coalesce(sum(return_value), 0)::DECIMAL(22,2) AS return_value,
        coalesce(sum(handling_cost), 0)::DECIMAL(22,2) AS handling_cost
    FROM movements JOIN sku_master USING (sku_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, (gross_revenue - return_value)::DECIMAL(22,2) AS net_revenue,
    (sum(net_revenue) OVER (PARTITION BY category, year(month_start) ORDER BY month_start))::DECIMAL(22,2)
        AS net_revenue_ytd
FROM months
