-- How often each stocked SKU was flagged out of stock, beside its fill rate.
WITH flags AS (
    SELECT sku_id, count(*) AS snapshots, count(*) FILTER (lower(stockout_flag) IN ('1', 'true')) AS stockouts,
        count(*) FILTER (lower(stockout_flag) IN ('1', 'true', '0', 'false')) AS known
    FROM inventory_snapshot
    GROUP BY ALL
), units AS (
    SELECT sku_id, sum(units_shipped) AS shipped, sum(units_ordered) AS ordered FROM sales_history GROUP BY ALL
)
SELECT sku_id, category, snapshots, stockouts, snapshots - known AS unknown_flags,
    (stockouts::HUGEINT * 100000 // nullif(known, 0) * 0.001)::DECIMAL(18,2) AS stockout_pct,
    (shipped::HUGEINT * 100000 // nullif(ordered, 0) * 0.001)::DECIMAL(18,2) AS fill_rate_pct
FROM sku_master JOIN flags USING (sku_id) LEFT JOIN units USING (sku_id)
