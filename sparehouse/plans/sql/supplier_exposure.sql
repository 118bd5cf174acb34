-- The last year's revenue, cost and duty of the SKUs that each supplier is quickest for.
WITH quickest AS (
    SELECT sku_id, supplier_id, unit_cost, count(DISTINCT supplier_id) OVER (PARTITION BY sku_id) AS sources
    FROM sku_sourcing AS offer JOIN supplier_master USING (supplier_id) JOIN sku_master USING (sku_id)
    WHERE offer.lead_time_days >= 0
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY offer.lead_time_days, supplier_id) = 1
), suppliers AS (
    SELECT supplier_id, country_of_origin,
        if(regexp_full_match(tariff_exposure, '[0-9]{1,3}(\.[0-9]{1,4})?%?'), rtrim(tariff_exposure, '%'), NULL) AS duty
    FROM supplier_master
), lines AS (
    FROM sales_history WHERE order_date BETWEEN DATE '2025-06-01' AND DATE '2026-05-30'
)
SELECT supplier_id, country_of_origin, count(DISTINCT sku_id) AS skus,
    coalesce(sum(lines.revenue), 0)::DECIMAL(22,2) AS revenue,
    coalesce(sum(if(sources = 1, lines.revenue, 0)), 0)::DECIMAL(22,2) AS sole_source_revenue,
    coalesce(sum(units_shipped * unit_cost::DECIMAL(22,2)), 0)::DECIMAL(22,2) AS cogs,
    (cogs * duty::DECIMAL(7,4) * 0.01)::DECIMAL(22,2) AS tariff_cost
FROM suppliers LEFT JOIN quickest USING (supplier_id) LEFT JOIN lines USING (sku_id)
GROUP BY supplier_id, country_of_origin, duty
