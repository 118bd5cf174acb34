-- New order lines per UTC day and category, valued on their ordered units.
WITH adds AS (
    SELECT DISTINCT event_id, make_timestamp(epoch_us(event_time))::DATE AS booking_date, category, units_ordered,
        units_ordered * (list_price::DECIMAL(22,2) * (1 - discount_pct * 0.01))::DECIMAL(22,2) AS amount
    FROM order_feed LEFT JOIN sku_master USING (sku_id)
    WHERE event_type = 'add'
)
SELECT booking_date, category, count(*) AS lines, coalesce(sum(units_ordered), 0)::BIGINT AS units_ordered,
    coalesce(sum(amount), 0)::DECIMAL(22,2) AS booked_revenue, count(*) - count(amount) AS unpriced_lines
FROM adds
GROUP BY ALL
