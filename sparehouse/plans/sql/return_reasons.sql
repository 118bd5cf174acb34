-- Returns per reason, with each reason's share of their value.
WITH reasons AS (
    SELECT return_reason, count(*) AS return_lines, sum(units_returned)::BIGINT AS units_returned,
        sum(return_value) AS amount, sum(handling_cost)::DECIMAL(22,2) AS handling_cost,
        sum(sum(return_value)) OVER () AS total
    FROM return_history
    GROUP BY return_reason
)
SELECT return_reason, return_lines, units_returned, amount::DECIMAL(22,2) AS return_value,
    ((amount * 100)::HUGEINT * 100000 // nullif(total * 100, 0)::HUGEINT * 0.001)::DECIMAL(18,2) AS pct_of_return_value,
    handling_cost
FROM reasons
ORDER BY return_value DESC NULLS LAST, return_reason NULLS FIRST
