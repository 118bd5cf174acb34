-- The sales table after each transaction's latest usable event.
WITH decided AS (
    SELECT order_feed.*, (list_price::DECIMAL(22,2) * (1 - discount_pct * 0.01))::DECIMAL(22,2) AS price
    FROM order_feed LEFT JOIN sku_master USING (sku_id)
    WHERE event_type = 'cancel' OR sku_id IS NOT NULL AND customer_id IS NOT NULL AND state_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM sales_history ANTI JOIN decided USING (transaction_id)
UNION ALL
SELECT transaction_id, order_date, ship_date, sku_id, customer_id, state_code, units_ordered, units_shipped,
    if(abs(price) < 100000000, price, NULL)::DECIMAL(10,2) AS unit_price, discount_pct,
    try_cast(units_shipped * unit_price::DECIMAL(22,2) AS DECIMAL(12,2)), order_channel,
    if(transaction_id IN (SELECT transaction_id FROM sales_history), 'updated', 'inserted')
FROM decided
WHERE event_type <> 'cancel'
