-- uses: valid_orders, clean_payments
SELECT order_id, product_id, customer_id, order_date, quantity, discount, order_amount,
       product_name, category, payment_id, payment_method, payment_status, order_amount AS revenue
FROM valid_orders
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM clean_payments ORDER BY order_id, payment_id)
    USING (order_id)
