-- uses: silver_payments
SELECT payment_method, payment_status, count(DISTINCT order_id) AS total_orders,
       sum(amount) AS total_payment_amount
FROM silver_payments
GROUP BY ALL
