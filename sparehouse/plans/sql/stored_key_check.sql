-- Missing and repeated primary keys in the warehouse tables.
WITH tables AS (
    SELECT unnest([
        'location_master', 'supplier_master', 'customer_master', 'sku_master',
        'sales_history', 'return_history', 'inventory_snapshot'
    ]) AS table_name
), keys(table_name, key) AS (
    SELECT 'location_master', state_code FROM location_master
    UNION ALL SELECT 'supplier_master', supplier_id FROM supplier_master
    UNION ALL SELECT 'customer_master', customer_id FROM customer_master
    UNION ALL SELECT 'sku_master', sku_id FROM sku_master
    UNION ALL SELECT 'sales_history', transaction_id FROM sales_history
    UNION ALL SELECT 'return_history', return_id FROM return_history
    UNION ALL SELECT 'inventory_snapshot', snapshot_id FROM inventory_snapshot
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key) AS copy FROM keys
)
SELECT table_name, count(copy) AS n_rows, count(copy) - count(key) AS null_keys,
    count(key) FILTER (copy = 2) AS duplicate_keys, count(key) FILTER (copy > 1) AS surplus_rows
FROM tables LEFT JOIN numbered USING (table_name)
GROUP BY table_name
