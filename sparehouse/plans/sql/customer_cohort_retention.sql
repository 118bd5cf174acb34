-- Each month's first-time buyers in that and every later month.
WITH lines AS (
    SELECT customer_id, revenue, date_trunc('month', order_date)::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, month)::INTEGER AS months_since, max(month) OVER () AS last_month
    FROM sales_history JOIN customer_master USING (customer_id)
    WHERE order_date IS NOT NULL
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, max(last_month))))::INTEGER AS months_since
    FROM lines
    GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(revenue), 0)::DECIMAL(22,2) AS revenue,
    (active_customers::HUGEINT * 100000 // nullif(cohort_size, 0) * 0.001)::DECIMAL(18,2) AS retention_pct
FROM calendar LEFT JOIN lines USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
