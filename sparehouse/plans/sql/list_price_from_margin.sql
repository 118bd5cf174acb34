-- The list price that earns each SKU's target margin.
WITH priced AS (
    SELECT sku_id, list_price AS current_list_price, greatest(100 - gross_margin_pct, 0) AS cost_pct,
        ((100 * unit_cost::DECIMAL(22,2) * 1000000)::HUGEINT * 1000
            // nullif(cost_pct * 1000000, 0)::HUGEINT * 0.001)::DECIMAL(18,2) AS price
    FROM sku_master
)
SELECT sku_id, price AS list_price, current_list_price, (price - current_list_price)::DECIMAL(18,2) AS price_change
FROM priced
