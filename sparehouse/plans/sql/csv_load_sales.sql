-- The valid sales records of the delivery, typed.
WITH layouts(table_name, layout) AS (
    -- Each column as name, type, and width or precision and scale. An exclamation mark means required.
    VALUES
    ('sales_history', [
        'transaction_id!:text:20', 'order_date:date', 'ship_date:date', 'sku_id!:text:20', 'customer_id!:text:20',
        'state_code!:text:2', 'units_ordered:int', 'units_shipped:int', 'unit_price:dec:10:2',
        'discount_pct:dec:7:4', 'revenue:dec:12:2', 'order_channel:text:30'
    ])
), declared AS (
    SELECT table_name, position, rtrim(part[1], '!') AS column_name, part[1] LIKE '%!' AS required,
        part[2] AS kind, part[3]::INTEGER AS size, part[4]::INTEGER AS places
    FROM (
        SELECT table_name, generate_subscripts(layout, 1) AS position, string_split(unnest(layout), ':') AS part
        FROM layouts
    )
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
), cells AS (
    SELECT record_id, table_name, column_name, fields[position] AS field,
        CASE
            WHEN field IS NULL THEN if(required, 'not_null', NULL)
            WHEN kind = 'text' THEN if(length(field) > size, 'max_length', NULL)
            WHEN CASE kind
                WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
                WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
                WHEN 'date' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_cast(field AS DATE) >= DATE '0001-01-01'
                ELSE regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AND round(
                    try_cast(regexp_extract(field, '[0-9]+(\.[0-9]{1,6})?') AS DECIMAL(30,6)) * (10 ** places)::INTEGER
                ) < (10 ** size)::BIGINT
            END IS NOT TRUE THEN 'type'
        END AS rule
    FROM records JOIN layouts USING (table_name) JOIN declared USING (table_name)
    WHERE len(fields) = len(layout)
), faults AS (
    SELECT record_id, table_name, column_name, rule FROM cells WHERE rule IS NOT NULL
    UNION ALL
    SELECT record_id, table_name, '*', 'malformed'
    FROM records JOIN layouts USING (table_name)
    WHERE len(fields) IS DISTINCT FROM len(layout)
)
SELECT record_id, fields[1] AS transaction_id, try_cast(fields[2] AS DATE) AS order_date,
    try_cast(fields[3] AS DATE) AS ship_date, fields[4] AS sku_id, fields[5] AS customer_id, fields[6] AS state_code,
    try_cast(fields[7] AS INTEGER) AS units_ordered, try_cast(fields[8] AS INTEGER) AS units_shipped,
    try_cast(fields[9] AS DECIMAL(10,2)) AS unit_price, try_cast(fields[10] AS DECIMAL(7,4)) AS discount_pct,
    try_cast(fields[11] AS DECIMAL(12,2)) AS revenue, fields[12] AS order_channel
FROM records ANTI JOIN faults USING (record_id)
WHERE table_name = 'sales_history'
