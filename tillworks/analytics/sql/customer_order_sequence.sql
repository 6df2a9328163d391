-- uses: valid_orders
SELECT order_id, customer_id, order_date, row_number() OVER w AS order_no,
       (order_date - lag(order_date) OVER w)::INTEGER AS days_since_previous,
       sum(order_amount) OVER w AS spend_to_date
FROM valid_orders
WHERE order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
