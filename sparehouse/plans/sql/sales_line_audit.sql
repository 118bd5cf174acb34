-- Each sales line with each rule that it breaks.
WITH judged AS (
    SELECT transaction_id, revenue,
        order_date IS NULL OR units_ordered IS NULL OR units_shipped IS NULL OR unit_price IS NULL OR revenue IS NULL
            AS missing_value,
        abs(revenue - units_shipped * unit_price::DECIMAL(22,2)) >= 0.01 AS revenue_mismatch,
        units_shipped > units_ordered AS over_shipped,
        units_ordered < 1 OR units_shipped < 0 AS bad_quantity,
        ship_date < order_date AS shipped_before_order,
        discount_pct < 0 OR discount_pct > 100 AS discount_out_of_range
    FROM sales_history
)
SELECT transaction_id, rule, revenue
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (transaction_id, revenue)) INTO NAME rule VALUE broken)
WHERE broken
