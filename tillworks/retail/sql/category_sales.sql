-- uses: valid_orders
SELECT category, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(order_amount) AS total_revenue,
       avg(order_amount) AS average_order_value
FROM valid_orders
GROUP BY ALL
