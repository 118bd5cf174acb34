-- Each booked return with each way in which it contradicts its sale.
WITH judged AS (
    SELECT return_id, back.transaction_id, return_value,
        sale.transaction_id IS NULL AS no_sale,
        back.sku_id <> sale.sku_id AS sku_mismatch,
        back.customer_id <> sale.customer_id AS customer_mismatch,
        return_date < ship_date AS before_shipping,
        return_date - ship_date > 30 AS after_30_days,
        return_value <> units_returned * unit_price::DECIMAL(22,2) AS value_mismatch,
        sum(coalesce(units_returned, 0))
            OVER (PARTITION BY back.transaction_id ORDER BY return_date NULLS LAST, return_id) > units_shipped
            AS over_returned
    FROM return_history AS back LEFT JOIN sales_history AS sale ON back.transaction_id = sale.transaction_id
)
SELECT return_id, rule, transaction_id, return_value
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (return_id, transaction_id, return_value)) INTO NAME rule VALUE broken)
WHERE broken
