-- Monthly lines and revenue per category, computed in full before and after the feed.
WITH decided AS (
    SELECT order_feed.*,
        try_cast(round(list_price::DECIMAL(22,2) * (1 - discount_pct * 0.01), 2) AS DECIMAL(10,2)) AS price
    FROM order_feed LEFT JOIN sku_master USING (sku_id)
    WHERE event_type = 'cancel' OR sku_id IS NOT NULL AND customer_id IS NOT NULL AND state_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time DESC, event_id DESC) = 1
), lines AS (
    SELECT false AS is_after, order_date, sku_id, revenue FROM sales_history
    UNION ALL
    SELECT true, order_date, sku_id, revenue FROM sales_history ANTI JOIN decided USING (transaction_id)
    UNION ALL
    SELECT true, order_date, sku_id, try_cast(units_shipped * price::DECIMAL(22,2) AS DECIMAL(12,2))
    FROM decided WHERE event_type <> 'cancel'
)
SELECT date_trunc('month', order_date)::DATE AS month_start, category,
    count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
    coalesce(sum(if(is_after, 0, revenue)), 0)::DECIMAL(22,2) AS revenue_before,
    coalesce(sum(if(is_after, revenue, 0)), 0)::DECIMAL(22,2) AS revenue_after,
    coalesce(sum(if(is_after, revenue, -revenue)), 0)::DECIMAL(22,2) AS revenue_change
FROM lines JOIN sku_master USING (sku_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
