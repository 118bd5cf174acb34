-- Returns within 30 days of the shipping of their sale.
SELECT return_id, transaction_id, sale.sku_id, sale.customer_id, order_channel,
    (return_date - ship_date)::INTEGER AS days_to_return, return_value
FROM return_history JOIN sales_history AS sale USING (transaction_id)
WHERE units_shipped > 0 AND days_to_return BETWEEN 0 AND 30
