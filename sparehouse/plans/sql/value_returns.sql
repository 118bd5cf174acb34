-- Requests against shipped lines as valued returns.
SELECT DISTINCT return_id, transaction_id, sku_id, customer_id, ship_date + lag_days AS return_date,
    CASE
        WHEN requested_units < 1 THEN 1 WHEN requested_units > units_shipped THEN units_shipped ELSE requested_units
    END AS units_returned,
    return_reason,
    (units_returned * unit_price::DECIMAL(22,2))::DECIMAL(22,2) AS return_value,
    coalesce(
        return_reason IN ('Overstock', 'Duplicate Order') OR return_reason = 'Wrong Part' AND passed_inspection, false
    ) AS restockable,
    (units_returned * unit_handling_cost::DECIMAL(22,2))::DECIMAL(22,2) AS handling_cost
FROM return_requests JOIN sales_history USING (transaction_id)
WHERE units_shipped > 0
