-- The price and revenue of each order event that is no cancellation.
SELECT DISTINCT event_id, transaction_id, sku_id, units_shipped, discount_pct,
    (list_price::DECIMAL(22,2) * (1 - discount_pct * 0.01))::DECIMAL(12,2) AS unit_price,
    (units_shipped * unit_price::DECIMAL(22,2))::DECIMAL(22,2) AS revenue
FROM order_feed LEFT JOIN sku_master USING (sku_id)
WHERE event_type <> 'cancel'
