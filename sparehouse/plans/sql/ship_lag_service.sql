-- Days to ship, and lines on time and in full, per month and channel.
WITH lines AS (
    SELECT *, if(units_shipped > 0 AND ship_date >= order_date, ship_date - order_date, NULL)::INTEGER AS days
    FROM sales_history
    WHERE order_date IS NOT NULL AND units_ordered > 0
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, order_channel, count(*) AS lines,
        count(days) AS shipped_lines, list(days ORDER BY days NULLS LAST) AS lags,
        count(*) FILTER (days <= 3 AND units_shipped >= units_ordered) AS otif_lines
    FROM lines
    GROUP BY ALL
)
SELECT month_start, order_channel, lines, shipped_lines,
    lags[(50 * shipped_lines + 99) // 100] AS median_lag_days, lags[(95 * shipped_lines + 99) // 100] AS p95_lag_days,
    otif_lines, (otif_lines::HUGEINT * 100000 // nullif(lines, 0) * 0.001)::DECIMAL(18,2) AS otif_pct
FROM months
