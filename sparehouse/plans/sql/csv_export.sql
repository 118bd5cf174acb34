-- For each exported column: its records, its empty fields and the characters of the others.
WITH tables(table_name, names, records) AS (
    SELECT 'supplier_master', (SELECT list(column_name) FROM (DESCRIBE supplier_master)),
        (SELECT list([*COLUMNS(*)]) FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier_master))
    UNION ALL
    SELECT 'customer_master', (SELECT list(column_name) FROM (DESCRIBE customer_master)),
        (SELECT list([*COLUMNS(*)]) FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_master))
    UNION ALL
    SELECT 'sku_master', (SELECT list(column_name) FROM (DESCRIBE sku_master)),
        (SELECT list([*COLUMNS(*)]) FROM (SELECT COLUMNS(*)::VARCHAR FROM sku_master))
    UNION ALL
    SELECT 'sales_history', (SELECT list(column_name) FROM (DESCRIBE sales_history)),
        (SELECT list([*COLUMNS(*)]) FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_history))
    UNION ALL
    SELECT 'return_history', (SELECT list(column_name) FROM (DESCRIBE return_history)),
        (SELECT list([*COLUMNS(*)]) FROM (SELECT COLUMNS(*)::VARCHAR FROM return_history))
    UNION ALL
    SELECT 'inventory_snapshot', (SELECT list(column_name) FROM (DESCRIBE inventory_snapshot)),
        (SELECT list([*COLUMNS(*)]) FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_snapshot))
), headers AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position FROM tables
), fields AS (
    SELECT table_name, column_name, position, record IS NOT NULL AS present,
        CASE
            WHEN column_name NOT IN ('is_private_label', 'restockable', 'stockout_flag') THEN record[position]
            WHEN lower(record[position]) IN ('1', 'true') THEN '1'
            WHEN lower(record[position]) IN ('0', 'false') THEN '0'
        END AS field
    FROM headers LEFT JOIN (SELECT table_name, unnest(records) AS record FROM tables) USING (table_name)
)
SELECT table_name, column_name, position, count(*) FILTER (present) AS row_count,
    count(*) FILTER (present AND coalesce(field, '') = '') AS empty_fields,
    coalesce(sum(length(field)), 0)::BIGINT AS total_chars
FROM fields
GROUP BY ALL
