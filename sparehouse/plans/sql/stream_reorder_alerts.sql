-- Counted weeks at or below the reorder point whose previous count was not.
WITH counts AS (
    SELECT sku_id, week_ending, units_on_hand
    FROM stock_counts
    WHERE week_ending IS NOT NULL AND units_on_hand >= 0
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_ending ORDER BY counted_at DESC, count_id DESC) = 1
), points AS (
    SELECT sku_id, reorder_point
    FROM inventory_snapshot
    WHERE week_ending IS NOT NULL AND reorder_point IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY week_ending DESC, snapshot_id DESC) = 1
)
SELECT *, lag(units_on_hand) OVER (PARTITION BY sku_id ORDER BY week_ending) AS previous_units
FROM counts JOIN points USING (sku_id)
QUALIFY units_on_hand <= reorder_point AND (previous_units IS NULL OR previous_units > reorder_point)
