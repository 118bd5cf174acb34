-- Delivered fields that break each rule of each column.
WITH layouts(table_name, layout) AS (
    -- Each column as name, type, and width or precision and scale. An exclamation mark means required.
    VALUES
    ('location_master', [
        'state_code!:text:2', 'state_name:text:40', 'region:text:30', 'market_tier:text:20',
        'registered_vehicles:bigint', 'population:bigint', 'vehicles_per_capita:dec:10:4',
        'actual_revenue_ly:dec:14:2', 'expected_revenue:dec:14:2', 'penetration_pct:dec:7:4'
    ]),
    ('supplier_master', [
        'supplier_id!:text:20', 'supplier_name:text:120', 'country_of_origin:text:50', 'lead_time_days:int',
        'quality_score:dec:7:4', 'tariff_exposure:text:20', 'min_order_qty:int', 'on_time_delivery_pct:dec:7:4'
    ]),
    ('customer_master', [
        'customer_id!:text:20', 'customer_name:text:120', 'customer_type:text:40', 'primary_state:text:2',
        'region:text:30', 'account_manager:text:80', 'credit_terms:text:30', 'customer_since:date',
        'credit_limit:dec:12:2', 'rfm_segment:text:30', 'churn_probability:dec:7:4'
    ]),
    ('sku_master', [
        'sku_id!:text:20', 'category:text:50', 'unit_cost:dec:10:2', 'list_price:dec:10:2',
        'gross_margin_pct:dec:7:4', 'fitment_breadth:int', 'supplier_count:int', 'is_private_label:text:5',
        'abc_class:text:1', 'xyz_class:text:1', 'composite_score:dec:10:4', 'tier_recommendation:text:30'
    ]),
    ('sales_history', [
        'transaction_id!:text:20', 'order_date:date', 'ship_date:date', 'sku_id!:text:20', 'customer_id!:text:20',
        'state_code!:text:2', 'units_ordered:int', 'units_shipped:int', 'unit_price:dec:10:2',
        'discount_pct:dec:7:4', 'revenue:dec:12:2', 'order_channel:text:30'
    ]),
    ('return_history', [
        'return_id!:text:20', 'transaction_id!:text:20', 'sku_id!:text:20', 'customer_id!:text:20',
        'return_date:date', 'units_returned:int', 'return_reason:text:30', 'return_value:dec:12:2',
        'restockable:text:5', 'handling_cost:dec:10:2'
    ]),
    ('inventory_snapshot', [
        'snapshot_id!:text:20', 'week_ending:date', 'sku_id!:text:20', 'units_on_hand:int', 'units_on_order:int',
        'reorder_point:int', 'reorder_qty:int', 'days_on_hand:dec:10:2', 'inventory_value:dec:12:2',
        'stockout_flag:text:5'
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
), rules AS (
    SELECT table_name, column_name, if(kind = 'text', 'max_length', 'type') AS rule FROM declared
    UNION
    SELECT table_name, column_name, 'not_null' FROM declared WHERE required
    UNION
    SELECT table_name, '*', 'malformed' FROM declared
)
SELECT table_name, column_name, rule, count(record_id) AS violations
FROM rules LEFT JOIN faults USING (table_name, column_name, rule)
GROUP BY ALL
