-- Regions with sales by revenue per vehicle. Ratios are compared by cross-multiplying.
WITH sold AS (
    SELECT region, sum(revenue) AS revenue FROM sales_history JOIN location_master USING (state_code) GROUP BY ALL
), markets AS (
    SELECT region, sum(registered_vehicles)::BIGINT AS vehicles, sum(population)::BIGINT AS population
    FROM location_master
    GROUP BY ALL
), regions AS (
    SELECT *, sum(revenue) OVER () AS total, revenue * nullif(sign(vehicles), 0) AS signed
    FROM sold JOIN markets USING (region)
)
SELECT region, revenue::DECIMAL(22,2) AS actual_revenue, vehicles AS registered_vehicles, population,
    ((revenue * 100)::HUGEINT * 10000000 // nullif(total * 100, 0)::HUGEINT * 0.00001)::DECIMAL(18,4)
        AS pct_of_total_revenue,
    ((1000 * revenue * 100)::HUGEINT * 1000 // nullif(vehicles * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2)
        AS revenue_per_1k_vehicles,
    (
        SELECT 1 + count(*) FROM regions AS better
        WHERE better.signed IS NOT NULL
            AND (own.signed IS NULL OR better.signed * abs(own.vehicles) > own.signed * abs(better.vehicles))
    )::INTEGER AS penetration_rank
FROM regions AS own
ORDER BY penetration_rank, region
