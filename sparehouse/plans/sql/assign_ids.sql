-- A consecutive key for every sales line.
SELECT transaction_id,
    printf('TXN%08d', row_number() OVER (ORDER BY sku_id, order_date NULLS FIRST, transaction_id) - 1) AS new_id
FROM sales_history
