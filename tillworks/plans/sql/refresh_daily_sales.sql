-- uses: upsert_orders, daily_sales
SELECT fresh.*, coalesce(earlier.total_orders, 0) AS previous_orders
FROM (SELECT order_date AS order_day, count(*) AS total_orders,
             sum(quantity)::BIGINT AS total_items, sum(order_amount) AS total_revenue,
             avg(order_amount) AS average_order_value
      FROM upsert_orders
      JOIN silver_customers USING (customer_id)
      JOIN silver_products USING (product_id)
      GROUP BY order_date) fresh
LEFT JOIN daily_sales earlier ON earlier.order_day IS NOT DISTINCT FROM fresh.order_day
