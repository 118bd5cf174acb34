-- The returns table with the valued requests that it does not have yet and whose amounts fit it.
WITH requested AS (
    SELECT DISTINCT *,
        if(requested_units IS NULL, NULL, greatest(1, least(requested_units, units_shipped))) AS units,
        return_reason IN ('Overstock', 'Duplicate Order') OR return_reason = 'Wrong Part' AND passed_inspection AS good
    FROM return_requests JOIN sales_history USING (transaction_id)
    WHERE units_shipped > 0 AND return_id NOT IN (SELECT return_id FROM return_history)
)
FROM return_history
UNION ALL
SELECT return_id, transaction_id, sku_id, customer_id, ship_date + lag_days, units, return_reason,
    try_cast(units * unit_price::DECIMAL(22,2) AS DECIMAL(12,2)), if(good, '1', '0'),
    try_cast(units * unit_handling_cost::DECIMAL(22,2) AS DECIMAL(10,2))
FROM requested
WHERE coalesce(abs(units * unit_price::DECIMAL(22,2)) < 1e10, true)
    AND coalesce(abs(units * unit_handling_cost::DECIMAL(22,2)) < 1e8, true)
