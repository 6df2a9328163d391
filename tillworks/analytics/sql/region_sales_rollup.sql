-- uses: valid_orders
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
                                           WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, state, city, count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products, sum(order_amount) AS total_revenue
FROM valid_orders
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
