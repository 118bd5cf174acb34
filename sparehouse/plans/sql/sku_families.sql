-- SKUs grouped by chains of frequent joint orders.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date, state_code, order_channel) AS basket, sku_id
    FROM sales_history JOIN sku_master USING (sku_id)
    WHERE order_date IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS orders FROM items
), pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b
    FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.sku_id < b.sku_id
    GROUP BY ALL
    HAVING count(*) >= 5
), links AS (
    SELECT unnest([sku_a, sku_b]) AS member, unnest([sku_b, sku_a]) AS neighbour
    FROM pairs
    WHERE 10 * pair_orders >= orders_a AND 10 * pair_orders >= orders_b
), reached(sku_id, member) AS (
    SELECT sku_id, sku_id FROM sku_master
    UNION
    SELECT sku_id, neighbour FROM reached JOIN links USING (member)
)
SELECT sku_id, min(member) AS family_id, count(*) AS family_size
FROM reached
GROUP BY sku_id
