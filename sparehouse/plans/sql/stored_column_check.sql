-- Stored text that is missing though required, or wider than declared.
WITH declared (table_name, column_name, width, required) AS (
    VALUES
        ('location_master', 'state_code', 2, true),
        ('location_master', 'state_name', 40, false),
        ('location_master', 'region', 30, false),
        ('location_master', 'market_tier', 20, false),
        ('supplier_master', 'supplier_id', 20, true),
        ('supplier_master', 'supplier_name', 120, false),
        ('supplier_master', 'country_of_origin', 50, false),
        ('supplier_master', 'tariff_exposure', 20, false),
        ('customer_master', 'customer_id', 20, true),
        ('customer_master', 'customer_name', 120, false),
        ('customer_master', 'customer_type', 40, false),
        ('customer_master', 'primary_state', 2, false),
        ('customer_master', 'region', 30, false),
        ('customer_master', 'account_manager', 80, false),
        ('customer_master', 'credit_terms', 30, false),
        ('customer_master', 'rfm_segment', 30, false),
        ('sku_master', 'sku_id', 20, true),
        ('sku_master', 'category', 50, false),
        ('sku_master', 'is_private_label', 5, false),
        ('sku_master', 'abc_class', 1, false),
        ('sku_master', 'xyz_class', 1, false),
        ('sku_master', 'tier_recommendation', 30, false),
        ('sales_history', 'transaction_id', 20, true),
        ('sales_history', 'sku_id', 20, true),
        ('sales_history', 'customer_id', 20, true),
        ('sales_history', 'state_code', 2, true),
        ('sales_history', 'order_channel', 30, false),
        ('return_history', 'return_id', 20, true),
        ('return_history', 'transaction_id', 20, true),
        ('return_history', 'sku_id', 20, true),
        ('return_history', 'customer_id', 20, true),
        ('return_history', 'return_reason', 30, false),
        ('return_history', 'restockable', 5, false),
        ('inventory_snapshot', 'snapshot_id', 20, true),
        ('inventory_snapshot', 'sku_id', 20, true),
        ('inventory_snapshot', 'stockout_flag', 5, false)
), records AS (
    SELECT 'location_master' AS table_name, to_json(location_master) AS record FROM location_master
    UNION ALL SELECT 'supplier_master', to_json(supplier_master) FROM supplier_master
    UNION ALL SELECT 'customer_master', to_json(customer_master) FROM customer_master
    UNION ALL SELECT 'sku_master', to_json(sku_master) FROM sku_master
    UNION ALL SELECT 'sales_history', to_json(sales_history) FROM sales_history
    UNION ALL SELECT 'return_history', to_json(return_history) FROM return_history
    UNION ALL SELECT 'inventory_snapshot', to_json(inventory_snapshot) FROM inventory_snapshot
), counted AS (
    SELECT table_name, column_name, required,
        count(record) - count(json_extract_string(record, column_name)) AS not_null,
        count(*) FILTER (length(json_extract_string(record, column_name)) > width) AS max_length
    FROM declared LEFT JOIN records USING (table_name)
    GROUP BY table_name, column_name, required
)
SELECT table_name, column_name, rule, violations
FROM counted UNPIVOT (violations FOR rule IN (not_null, max_length))
WHERE required OR rule = 'max_length'
