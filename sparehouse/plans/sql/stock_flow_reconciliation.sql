-- Each stock reading against the one before it and the shipments and restocked returns in between.
WITH readings AS (
    SELECT sku_id, week_ending, units_on_hand, unit_cost FROM inventory_snapshot JOIN sku_master USING (sku_id)
    WHERE week_ending IS NOT NULL AND units_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_ending ORDER BY snapshot_id DESC) = 1
), periods AS (
    SELECT *, lag(week_ending) OVER by_date AS opening_date, lag(units_on_hand) OVER by_date AS opening_units
    FROM readings WINDOW by_date AS (PARTITION BY sku_id ORDER BY week_ending)
    QUALIFY opening_date IS NOT NULL
), moved AS (
    SELECT *,
        (SELECT coalesce(sum(units_shipped), 0)::BIGINT FROM sales_history s
            WHERE s.sku_id = p.sku_id AND units_shipped > 0
                AND ship_date > opening_date AND ship_date <= week_ending) AS shipped,
        (SELECT coalesce(sum(units_returned), 0)::BIGINT FROM return_history r
            WHERE r.sku_id = p.sku_id AND units_returned > 0 AND lower(restockable) IN ('1', 'true')
                AND return_date > opening_date AND return_date <= week_ending) AS restocked
    FROM periods p
)
SELECT sku_id, week_ending, opening_date, opening_units, shipped AS units_shipped, restocked AS units_restocked,
    units_on_hand AS closing_units,
    greatest(shipped - restocked + units_on_hand - opening_units, 0) AS implied_receipts,
    greatest(restocked - shipped + opening_units - units_on_hand, 0) AS unexplained_loss,
    (unexplained_loss * unit_cost)::DECIMAL(28,2) AS loss_value
FROM moved
