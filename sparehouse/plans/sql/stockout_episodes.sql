-- Runs of readings with nothing on hand, each at most a week after the last.
WITH readings AS (
    FROM inventory_snapshot
    WHERE week_ending IS NOT NULL AND units_on_hand IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY sku_id, week_ending)
), marked AS (
    SELECT *, coalesce(lag(units_on_hand) OVER past <> 0 OR week_ending - lag(week_ending) OVER past > 7, true)
        AS starts
    FROM readings
    WINDOW past AS (PARTITION BY sku_id ORDER BY week_ending)
), spells AS (
    SELECT sku_id, week_ending,
        max(if(starts, week_ending, NULL)) OVER (PARTITION BY sku_id ORDER BY week_ending) AS first_week
    FROM marked
    WHERE units_on_hand = 0
)
SELECT sku_id, first_week, max(week_ending) AS last_week, count(*) AS weeks, (
    SELECT min(later.week_ending) FROM readings AS later
    WHERE later.sku_id = spells.sku_id AND later.week_ending > first_week AND later.units_on_hand > 0
) AS recovered_week
FROM spells
GROUP BY sku_id, first_week
