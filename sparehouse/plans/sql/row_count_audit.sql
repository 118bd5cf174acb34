-- Rows per warehouse table beside the nominal number.
WITH nominal(table_name, expected) AS (
    VALUES ('location_master', 51), ('supplier_master', 45), ('customer_master', 200), ('sku_master', 500),
        ('sales_history', 750000), ('return_history', 37500), ('inventory_snapshot', 26000)
), keys(table_name, key) AS (
    SELECT 'location_master', state_code FROM location_master
    UNION ALL SELECT 'supplier_master', supplier_id FROM supplier_master
    UNION ALL SELECT 'customer_master', customer_id FROM customer_master
    UNION ALL SELECT 'sku_master', sku_id FROM sku_master
    UNION ALL SELECT 'sales_history', transaction_id FROM sales_history
    UNION ALL SELECT 'return_history', return_id FROM return_history
    UNION ALL SELECT 'inventory_snapshot', snapshot_id FROM inventory_snapshot
)
SELECT table_name, count(keys.table_name) AS rows_loaded, expected::BIGINT AS expected
FROM nominal LEFT JOIN keys USING (table_name)
GROUP BY ALL
