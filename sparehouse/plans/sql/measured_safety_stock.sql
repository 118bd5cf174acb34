-- Safety stock from the deviation of 364 daily demands, beside that from the assumed one.
WITH leads AS (
    SELECT sku_id, min(lead_time_days) AS lead_days FROM sku_sourcing WHERE lead_time_days >= 0 GROUP BY ALL
), calendar AS (
    SELECT sku_id, lead_days, DATE '2025-06-01' + number::INTEGER AS order_date
    FROM sku_master JOIN leads USING (sku_id), range(364) AS days(number)
), days AS (
    SELECT sku_id, lead_days, order_date, sum(if(units_shipped > 0, units_shipped, 0)) AS units
    FROM calendar LEFT JOIN sales_history USING (sku_id, order_date)
    GROUP BY ALL
)
SELECT sku_id, lead_days AS lead_time_days, avg(units) AS mean_daily, stddev_samp(units) AS stddev_daily,
    1.88 * stddev_daily * sqrt(lead_days) AS measured_safety_stock,
    1.88 * 0.6 * mean_daily * sqrt(lead_days) AS assumed_safety_stock
FROM days
GROUP BY sku_id, lead_days
