-- Measures of the seven tables as they must come back: empty text as null, and flags as 1, 0 or null.
WITH flags AS (
    SELECT MAP {'1': '1', 'true': '1', '0': '0', 'false': '0'} AS digits
), restored (table_name, fields, texts, amount) AS (
    SELECT 'location_master', [UNPACK(COLUMNS(*)::VARCHAR)], concat(state_code, state_name, region, market_tier),
        population::DECIMAL(28,2)
    FROM location_master
    UNION ALL
    SELECT 'supplier_master', [UNPACK(COLUMNS(*)::VARCHAR)], concat(supplier_id, supplier_name, country_of_origin,
        tariff_exposure), min_order_qty::DECIMAL(28,2)
    FROM supplier_master
    UNION ALL
    SELECT 'customer_master', [UNPACK(COLUMNS(*)::VARCHAR)], concat(customer_id, customer_name, customer_type,
        primary_state, region, account_manager, credit_terms, rfm_segment), credit_limit::DECIMAL(28,2)
    FROM customer_master
    UNION ALL
    SELECT 'sku_master', [UNPACK(COLUMNS(*)::VARCHAR)], concat(sku_id, category, is_private_label, abc_class,
        xyz_class, tier_recommendation), unit_cost::DECIMAL(28,2)
    FROM (SELECT * REPLACE (digits[lower(is_private_label)] AS is_private_label) FROM sku_master, flags)
    UNION ALL
    SELECT 'sales_history', [UNPACK(COLUMNS(*)::VARCHAR)], concat(transaction_id, sku_id, customer_id, state_code,
        order_channel), revenue::DECIMAL(28,2)
    FROM sales_history
    UNION ALL
    SELECT 'return_history', [UNPACK(COLUMNS(*)::VARCHAR)], concat(return_id, transaction_id, sku_id, customer_id,
        return_reason, restockable), return_value::DECIMAL(28,2)
    FROM (SELECT * REPLACE (digits[lower(restockable)] AS restockable) FROM return_history, flags)
    UNION ALL
    SELECT 'inventory_snapshot', [UNPACK(COLUMNS(*)::VARCHAR)], concat(snapshot_id, sku_id, stockout_flag),
        inventory_value::DECIMAL(28,2)
    FROM (SELECT * REPLACE (digits[lower(stockout_flag)] AS stockout_flag) FROM inventory_snapshot, flags)
)
SELECT table_name, count(fields) AS row_count,
    coalesce(sum(len(list_filter(fields, lambda field: coalesce(field, '') = ''))), 0)::BIGINT AS null_values,
    coalesce(sum(length(texts)), 0)::BIGINT AS text_chars,
    count(*) FILTER (regexp_matches(texts, '[\r\n]')) AS multiline_rows,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS control_total
FROM information_schema.tables LEFT JOIN restored USING (table_name)
WHERE regexp_matches(table_name, '_(master|history|snapshot)$')
GROUP BY ALL
