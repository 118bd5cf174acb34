-- Gaps, repeats and contradictions in each SKU's stock record.
WITH calendar AS (
    SELECT sku_id, DATE '2025-06-07' + 7 * number::INTEGER AS week_ending FROM sku_master, range(52) AS weeks(number)
), weeks AS (
    SELECT sku_id, week_ending, count(snapshot_id) AS copies
    FROM calendar LEFT JOIN inventory_snapshot USING (sku_id, week_ending)
    GROUP BY ALL
), coverage AS (
    SELECT sku_id, count(*) FILTER (copies = 0) AS missing_weeks, count(*) FILTER (copies > 1) AS repeated_weeks,
        sum(copies)::BIGINT AS on_calendar
    FROM weeks
    GROUP BY ALL
), conflicts AS (
    SELECT sku_id, count(snapshot_id) AS snapshots,
        count(*) FILTER (
            lower(stockout_flag) IN ('1', 'true') AND units_on_hand <> 0
            OR lower(stockout_flag) IN ('0', 'false') AND units_on_hand = 0
        ) AS flag_conflicts,
        count(*) FILTER (inventory_value <> units_on_hand * unit_cost::DECIMAL(22,2)) AS value_conflicts
    FROM sku_master LEFT JOIN inventory_snapshot USING (sku_id)
    GROUP BY ALL
)
SELECT sku_id, snapshots, missing_weeks, repeated_weeks, snapshots - on_calendar AS off_calendar,
    flag_conflicts, value_conflicts
FROM coverage JOIN conflicts USING (sku_id)
