-- Pairs of SKUs that share at least five orders.
WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date, state_code, order_channel) AS basket, sku_id
    FROM sales_history
    WHERE order_date IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS orders FROM items
), pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b
    FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.sku_id < b.sku_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM pairs
