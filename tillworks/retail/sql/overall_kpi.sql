-- uses: valid_orders
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products, sum(quantity)::BIGINT AS total_items,
       sum(order_amount) AS total_revenue, avg(order_amount) AS aov
FROM valid_orders
