-- Each state's revenue of the last year against its vehicles' share of the total.
WITH states AS (
    SELECT state_code, if(registered_vehicles > 0, registered_vehicles, NULL) AS vehicles,
        coalesce(sum(revenue) FILTER (order_date BETWEEN DATE '2025-06-01' AND DATE '2026-05-30'), 0) AS actual
    FROM location_master LEFT JOIN sales_history USING (state_code)
    GROUP BY ALL
), market AS (
    SELECT sum(actual) AS total, sum(vehicles)::BIGINT AS fleet FROM states WHERE vehicles IS NOT NULL
)
SELECT state_code, actual::DECIMAL(22,2) AS actual_revenue_ly,
    ((total * vehicles * 100)::HUGEINT * 1000 // nullif(fleet * 100, 0)::HUGEINT * 0.001)::DECIMAL(22,2)
        AS expected_revenue,
    ((actual * fleet * 100)::HUGEINT * 10000000 // nullif(total * vehicles * 100,
        0)::HUGEINT * 0.00001)::DECIMAL(18,4) AS penetration_pct
FROM states, market
