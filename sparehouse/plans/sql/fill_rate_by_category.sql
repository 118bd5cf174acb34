-- The fill rate per sold category and overall, against the 97% guardrail.
WITH units AS (
    SELECT if(grouping(sku.category) = 1, '** OVERALL **', sku.category) AS category,
        grouping(sku.category) = 1 AS is_total,
        sum(units_ordered)::BIGINT AS units_ordered, sum(units_shipped)::BIGINT AS units_shipped
    FROM sales_history JOIN sku_master AS sku USING (sku_id)
    GROUP BY ROLLUP (sku.category)
    HAVING count(*) > 0
)
SELECT *, (units_shipped::HUGEINT * 100000 // nullif(units_ordered, 0) * 0.001)::DECIMAL(18,2) AS fill_rate_pct,
    if(sign(units_ordered) * units_shipped * 100 < abs(units_ordered) * 97, 'BELOW 97% guardrail', 'OK')
        AS guardrail_status
FROM units
ORDER BY is_total, fill_rate_pct NULLS FIRST, category NULLS FIRST
