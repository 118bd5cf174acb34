-- Accounts grouped by chains of names that are at most one edit apart.
WITH RECURSIVE names AS (
    SELECT customer_id, primary_state, lower(regexp_replace(customer_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM customer_master
    WHERE length(name) >= 8
), links AS (
    SELECT a.customer_id AS member, b.customer_id AS neighbour
    FROM names AS a JOIN names AS b USING (primary_state)
    WHERE levenshtein(a.name, b.name) <= 1
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customer_master
    UNION
    SELECT customer_id, neighbour FROM reached JOIN links USING (member)
), bought AS (
    SELECT customer_id AS member, sum(revenue) AS revenue FROM sales_history GROUP BY ALL
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size,
    coalesce(sum(revenue), 0)::DECIMAL(22,2) AS group_revenue
FROM reached LEFT JOIN bought USING (member)
GROUP BY customer_id
