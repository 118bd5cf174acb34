-- Each supplier's ratings beside the last year's service on the SKUs that it is quickest for.
WITH quickest AS (
    SELECT sku_id, supplier_id
    FROM sku_sourcing AS offer JOIN supplier_master USING (supplier_id) JOIN sku_master USING (sku_id)
    WHERE offer.lead_time_days >= 0
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY offer.lead_time_days, supplier_id) = 1
), facts AS (
    SELECT sku_id, order_date AS day, units_ordered, units_shipped FROM sales_history
    UNION ALL BY NAME
    SELECT sku_id, return_date AS day, units_returned FROM return_history
    UNION ALL BY NAME
    SELECT sku_id, week_ending AS day, lower(stockout_flag) AS flag FROM inventory_snapshot
), totals AS (
    SELECT supplier_id, quality_score, on_time_delivery_pct, count(DISTINCT sku_id) AS skus,
        sum(units_ordered) AS ordered, sum(units_shipped) AS shipped, coalesce(sum(units_returned), 0) AS returned,
        count(*) FILTER (flag IN ('1', 'true')) AS stockouts,
        count(*) FILTER (flag IN ('1', 'true', '0', 'false')) AS known
    FROM supplier_master
    LEFT JOIN quickest USING (supplier_id)
    LEFT JOIN (FROM facts WHERE day BETWEEN DATE '2025-06-01' AND DATE '2026-05-30') USING (sku_id)
    GROUP BY ALL
)
SELECT supplier_id, quality_score, on_time_delivery_pct, skus,
    (shipped::HUGEINT * 100000 // nullif(ordered, 0) * 0.001)::DECIMAL(18,2) AS fill_rate_pct,
    (returned::HUGEINT * 100000 // nullif(shipped, 0) * 0.001)::DECIMAL(18,2) AS return_rate_pct,
    (stockouts::HUGEINT * 100000 // nullif(known, 0) * 0.001)::DECIMAL(18,2) AS stockout_pct
FROM totals
