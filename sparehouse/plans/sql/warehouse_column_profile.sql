-- Counts, range and most frequent value of every column of the seven tables.
WITH cells AS (
    SELECT 'location_master' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM location_master) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'supplier_master' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier_master) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_master' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_master) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sku_master' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sku_master) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_history' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_history) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'return_history' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM return_history) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory_snapshot' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_snapshot)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE regexp_matches(table_name, '_(master|history|snapshot)$')
), counted AS (
    SELECT table_name, column_name, text, count(cells.table_name) AS copies,
        CASE WHEN data_type = 'DATE' THEN try_cast(text AS DATE) - DATE '1970-01-01'
            WHEN data_type <> 'VARCHAR' THEN try_cast(text AS DECIMAL(38,4)) END AS number
    FROM declared LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
    sum(if(text IS NULL, copies, 0))::BIGINT AS null_count,
    count(text) AS distinct_values,
    first(text ORDER BY number, text) FILTER (text IS NOT NULL) AS min_value,
    last(text ORDER BY number, text) FILTER (text IS NOT NULL) AS max_value,
    first(text ORDER BY copies DESC, number, text) FILTER (text IS NOT NULL) AS top_value,
    max(if(text IS NULL, 0, copies)) AS top_count
FROM counted
GROUP BY ALL
