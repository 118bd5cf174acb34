-- Lines after which an account's purchases of 30 days exceed its limit.
WITH lines AS (
    SELECT transaction_id, customer_id, order_date,
        (coalesce(sum(revenue) OVER earlier_days, 0) + coalesce(sum(revenue) OVER same_day, 0))::DECIMAL(22,2)
            AS exposure,
        credit_limit
    FROM sales_history JOIN customer_master USING (customer_id)
    WHERE order_date IS NOT NULL
    WINDOW same_day AS (PARTITION BY customer_id, order_date ORDER BY transaction_id),
        earlier_days AS (
            PARTITION BY customer_id ORDER BY order_date
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
)
SELECT *, (exposure - credit_limit)::DECIMAL(22,2) AS excess
FROM lines
WHERE exposure > credit_limit
