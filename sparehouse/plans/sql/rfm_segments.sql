-- Each customer's fifth among buyers on recency, frequency and money.
WITH buyers AS (
    SELECT customer_id, (DATE '2026-05-30' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_date) AS days, coalesce(sum(revenue), 0) AS spent
    FROM sales_history JOIN customer_master USING (customer_id)
    WHERE order_date <= DATE '2026-05-30'
    GROUP BY ALL
), scored AS (
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY days) - 1) // count(*) OVER ())::INTEGER AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM buyers
)
SELECT customer_id, recency_days, coalesce(days, 0) AS frequency, coalesce(spent, 0)::DECIMAL(22,2) AS monetary,
    r_score, f_score, m_score, r_score::VARCHAR || f_score || m_score AS rfm_segment
FROM customer_master LEFT JOIN scored USING (customer_id)
