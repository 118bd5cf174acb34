-- Monthly revenue of every named category on a gap-free calendar, beside the year before.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM sales_history
), sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(revenue) AS revenue
    FROM sales_history JOIN sku_master USING (sku_id)
    GROUP BY ALL
), grid AS (
    SELECT category, month_start, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue
    FROM (SELECT DISTINCT category, month_start FROM sku_master, months WHERE category IS NOT NULL)
    LEFT JOIN sold USING (category, month_start)
), paired AS (
    SELECT now.*, earlier.revenue AS base, (now.revenue - earlier.revenue)::DECIMAL(22,2) AS yoy_change
    FROM grid AS now
    LEFT JOIN grid AS earlier
        ON earlier.category = now.category AND earlier.month_start = now.month_start - INTERVAL 1 YEAR
)
SELECT category, month_start, year(month_start)::INTEGER AS sales_year, month(month_start)::INTEGER AS sales_month,
    revenue, base AS revenue_prior_year, yoy_change,
    ((yoy_change * 100)::HUGEINT * 100000 // nullif(greatest(base, 0) * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2)
        AS yoy_pct
FROM paired
ORDER BY category, month_start
