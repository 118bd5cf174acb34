-- Every sales line with its product, customer, region, cost and returns.
WITH sent_back AS (
    SELECT transaction_id, count(*) AS lines, sum(units_returned) AS units, sum(return_value) AS amount
    FROM return_history
    GROUP BY ALL
)
SELECT transaction_id, date_trunc('month', order_date)::DATE AS order_month, sku_id, category, customer_id,
    customer_type, location_master.region, revenue,
    (units_shipped * unit_cost::DECIMAL(22,2))::DECIMAL(22,2) AS cogs,
    coalesce(lines, 0) AS return_lines, coalesce(units, 0)::BIGINT AS units_returned,
    coalesce(amount, 0)::DECIMAL(22,2) AS return_value, (revenue - return_value)::DECIMAL(22,2) AS net_revenue
FROM sales_history
LEFT JOIN sku_master USING (sku_id)
LEFT JOIN customer_master USING (customer_id)
LEFT JOIN location_master USING (state_code)
LEFT JOIN sent_back USING (transaction_id)
