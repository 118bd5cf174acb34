-- Every SKU with each of 52 Saturdays and its seasonal index.
SELECT sku_id, DATE '2025-06-07' + 7 * number::INTEGER AS week_ending, weekofyear(week_ending)::INTEGER AS iso_week,
    round(1 + 0.18 * sin(2 * pi() * (iso_week - 10) / 52) + 0.10 * sin(2 * pi() * (iso_week - 36) / 52), 6)
        AS seasonal_index
FROM sku_master, range(52) AS weeks(number)
