-- The latest state of each order line in the feed.
SELECT transaction_id, event_id AS last_event_id, event_time AS last_event_time,
    min(event_time) OVER line AS first_event_time, count(DISTINCT event_id) OVER line AS events,
    event_type = 'cancel' AS cancelled, order_date, sku_id, customer_id, units_ordered, units_shipped
FROM order_feed
WINDOW line AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (line ORDER BY event_time DESC, event_id DESC) = 1
