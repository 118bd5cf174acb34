-- Missing and repeated primary keys among the delivered records that are not malformed.
WITH tables(table_name, width) AS (
    VALUES ('location_master', 10), ('supplier_master', 8), ('customer_master', 11), ('sku_master', 12),
        ('sales_history', 12), ('return_history', 10), ('inventory_snapshot', 10)
), pieces AS (
    SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS text,
        regexp_extract_all(text, '("([^"]|"")*"|[^",]*),') AS pieces
    FROM csv_drop
    WHERE line_no > 1 AND text <> ','
), records AS (
    -- The quoting is sound if the fields that were found make up the whole line.
    SELECT record_id, table_name, file_name,
        CASE WHEN array_to_string(pieces, '') = text THEN
            [nullif(if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), piece[:-2]), '') FOR piece IN pieces]
        END AS fields
    FROM pieces
), keys AS (
    SELECT table_name, fields[1] AS key FROM records JOIN tables USING (table_name) WHERE len(fields) = width
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key) AS copy FROM keys
)
SELECT table_name, count(copy) AS n_rows, count(copy) - count(key) AS null_keys,
    count(key) FILTER (copy = 2) AS duplicate_keys, count(key) FILTER (copy > 1) AS surplus_rows
FROM tables LEFT JOIN numbered USING (table_name)
GROUP BY table_name
