-- The SKU master after the last valid delivered record of each SKU.
WITH layouts(table_name, layout) AS (
    -- Each column as name, type, and width or precision and scale. An exclamation mark means required.
    VALUES
    ('sku_master', [
        'sku_id!:text:20', 'category:text:50', 'unit_cost:dec:10:2', 'list_price:dec:10:2',
        'gross_margin_pct:dec:7:4', 'fitment_breadth:int', 'supplier_count:int', 'is_private_label:text:5',
        'abc_class:text:1', 'xyz_class:text:1', 'composite_score:dec:10:4', 'tier_recommendation:text:30'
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
), spelt AS (
    SELECT false AS delivered, sku_id, category, unit_cost, list_price, gross_margin_pct, fitment_breadth,
        supplier_count, lower(is_private_label) AS flag
    FROM sku_master
    UNION ALL
    SELECT true, fields[1], fields[2], try_cast(fields[3] AS DECIMAL(10,2)), try_cast(fields[4] AS DECIMAL(10,2)),
        try_cast(fields[5] AS DECIMAL(7,4)), try_cast(fields[6] AS INTEGER), try_cast(fields[7] AS INTEGER),
        lower(fields[8])
    FROM records ANTI JOIN faults USING (record_id)
    WHERE table_name = 'sku_master'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY fields[1])
), versions AS (
    SELECT * EXCLUDE (delivered, flag),
        CASE WHEN flag IN ('1', 'true') THEN true WHEN flag IN ('0', 'false') THEN false END AS is_private_label,
        bool_or(delivered) AS in_file, bool_or(NOT delivered) AS in_master
    FROM spelt
    GROUP BY ALL
)
SELECT * EXCLUDE (in_file, in_master),
    CASE
        WHEN NOT in_file THEN 'absent'
        WHEN in_master THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY sku_id) > 1 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY in_file DESC) = 1
