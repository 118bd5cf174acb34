-- Rows, orphans and missing values under each of the seven foreign keys.
WITH links(constraint_name, row_key, named, orphaned) AS (
    SELECT 'fk_sales_sku', transaction_id, sku_id, sku_id NOT IN (SELECT sku_id FROM sku_master)
    FROM sales_history
    UNION ALL
    SELECT 'fk_sales_customer', transaction_id, customer_id,
        customer_id NOT IN (SELECT customer_id FROM customer_master)
    FROM sales_history
    UNION ALL
    SELECT 'fk_sales_state', transaction_id, state_code, state_code NOT IN (SELECT state_code FROM location_master)
    FROM sales_history
    UNION ALL
    SELECT 'fk_returns_txn', return_id, transaction_id, transaction_id NOT IN (SELECT transaction_id FROM sales_history)
    FROM return_history
    UNION ALL
    SELECT 'fk_returns_sku', return_id, sku_id, sku_id NOT IN (SELECT sku_id FROM sku_master)
    FROM return_history
    UNION ALL
    SELECT 'fk_returns_customer', return_id, customer_id, customer_id NOT IN (SELECT customer_id FROM customer_master)
    FROM return_history
    UNION ALL
    SELECT 'fk_inv_sku', snapshot_id, sku_id, sku_id NOT IN (SELECT sku_id FROM sku_master)
    FROM inventory_snapshot
)
SELECT constraint_name, count(row_key) AS child_rows, count(*) FILTER (orphaned) AS orphan_rows,
    count(DISTINCT named) FILTER (orphaned) AS orphan_keys
FROM unnest([
    'fk_sales_sku', 'fk_sales_customer', 'fk_sales_state',
    'fk_returns_txn', 'fk_returns_sku', 'fk_returns_customer', 'fk_inv_sku'
]) AS constraints(constraint_name)
LEFT JOIN links USING (constraint_name)
GROUP BY constraint_name
