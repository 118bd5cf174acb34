-- The shipped lines with the smallest seeded digests, a twentieth of all lines in number.
SELECT transaction_id, order_date, ship_date, sku_id, customer_id, units_shipped, unit_price
FROM sales_history
WHERE units_shipped > 0
QUALIFY row_number() OVER (ORDER BY md5('42:' || transaction_id), transaction_id)
    <= (SELECT count(*) // 20 FROM sales_history)
