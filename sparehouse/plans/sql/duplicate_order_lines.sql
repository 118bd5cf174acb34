-- Dated lines that repeat one with a smaller id.
SELECT transaction_id, min(transaction_id) OVER twins AS original_id, count(*) OVER twins AS group_size, revenue,
    transaction_id IN (SELECT transaction_id FROM return_history WHERE return_reason = 'Duplicate Order')
        AS returned_as_duplicate
FROM sales_history
WHERE order_date IS NOT NULL
WINDOW twins AS (PARTITION BY customer_id, sku_id, order_date, state_code, order_channel, units_ordered, unit_price)
QUALIFY transaction_id <> original_id
