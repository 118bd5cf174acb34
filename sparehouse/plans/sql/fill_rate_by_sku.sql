-- Each sold SKU's fill rate against the 97% guardrail.
WITH units AS (
    SELECT sku_id, category, sum(units_ordered)::BIGINT AS units_ordered, sum(units_shipped)::BIGINT AS units_shipped
    FROM sales_history JOIN sku_master USING (sku_id)
    GROUP BY ALL
)
SELECT *, (units_shipped::HUGEINT * 100000 // nullif(units_ordered, 0) * 0.001)::DECIMAL(18,2) AS fill_rate_pct,
    if(sign(units_ordered) * units_shipped * 100 < abs(units_ordered) * 97, 'BELOW 97% guardrail', 'OK')
        AS guardrail_status
FROM units
ORDER BY fill_rate_pct NULLS FIRST, sku_id
