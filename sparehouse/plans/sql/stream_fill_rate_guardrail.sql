-- The fill rate of new order lines per category and window of seven UTC days.
WITH adds AS (
    SELECT DISTINCT event_id, make_timestamp(epoch_us(event_time))::DATE AS day, category, units_ordered, units_shipped
    FROM order_feed JOIN sku_master USING (sku_id)
    WHERE event_type = 'add' AND units_ordered > 0 AND units_shipped IS NOT NULL
), units AS (
    SELECT category, day - age::INTEGER AS window_start,
        sum(units_ordered)::BIGINT AS units_ordered, sum(units_shipped)::BIGINT AS units_shipped
    FROM adds, range(7) AS ages(age)
    GROUP BY ALL
)
SELECT *, (units_shipped::HUGEINT * 100000 // nullif(units_ordered, 0) * 0.001)::DECIMAL(18,2) AS fill_rate_pct,
    if(sign(units_ordered) * units_shipped * 100 < abs(units_ordered) * 97, 'BELOW 97% guardrail', 'OK')
        AS guardrail_status
FROM units
