-- uses: valid_orders
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_items, sum(order_amount) AS total_spend,
       avg(order_amount) AS average_order_value
FROM valid_orders
GROUP BY ALL
