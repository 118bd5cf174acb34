-- Each shipped line's revenue times the return rates of all lags beyond its age, per category and month.
WITH lines AS (
    SELECT transaction_id, category, ship_date, revenue, DATE '2026-05-30' - ship_date AS age
    FROM sales_history JOIN sku_master USING (sku_id)
    WHERE units_shipped > 0 AND revenue > 0 AND ship_date <= '2026-05-30'
), sent_back AS (
    SELECT transaction_id, category, return_value, return_date - ship_date AS days, return_date <= '2026-05-30' AS known
    FROM return_history JOIN lines USING (transaction_id)
    WHERE return_date >= ship_date
), rates AS (
    SELECT category, days, sum(return_value)::DOUBLE / (
        SELECT sum(revenue) FROM lines WHERE lines.category IS NOT DISTINCT FROM sent_back.category AND age >= days
    )::DOUBLE AS rate
    FROM sent_back WHERE known GROUP BY category, days
), per_line AS (
    SELECT *,
        (SELECT sum(return_value) FROM sent_back b WHERE b.transaction_id = lines.transaction_id AND known) AS so_far,
        (SELECT sum(return_value) FROM sent_back b
            WHERE b.transaction_id = lines.transaction_id AND NOT known) AS later,
        (SELECT sum(rate) FROM rates WHERE rates.category IS NOT DISTINCT FROM lines.category AND days > age) AS to_come
    FROM lines
)
SELECT category, date_trunc('month', ship_date)::DATE AS ship_month, sum(revenue)::DECIMAL(22,2) AS revenue,
    coalesce(sum(so_far), 0)::DECIMAL(22,2) AS returned_to_date,
    coalesce(sum(later), 0)::DECIMAL(22,2) AS returned_later,
    coalesce(sum(revenue * to_come), 0) AS reserve
FROM per_line
GROUP BY ALL
