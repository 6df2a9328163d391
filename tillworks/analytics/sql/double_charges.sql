-- uses: valid_orders, silver_payments
WITH payments AS (SELECT *, lower(trim(payment_status, ' ')) AS status FROM silver_payments),
days AS (
    SELECT order_id, customer_id, amount, payment_date, count(*) AS n, min(payment_id) AS first_id
    FROM payments
    JOIN valid_orders USING (order_id)
    WHERE status = 'paid' AND payment_date IS NOT NULL AND amount > 0 AND amount = order_amount
    GROUP BY ALL
    HAVING n > 1
),
flows AS (
    SELECT order_id, round(fsum(if(status = 'paid', amount, 0)), 2) AS paid,
           round(fsum(if(status = 'refunded', amount, 0)), 2) AS refunded
    FROM payments
    GROUP BY order_id
)
SELECT order_id, customer_id, amount, min(payment_date) AS payment_date, sum(n)::BIGINT AS n_charges,
       min(first_id) AS first_payment_id, refunded,
       round(greatest(least(amount * sum(n - 1), paid - refunded - amount), 0), 2) AS excess
FROM days
JOIN flows USING (order_id)
GROUP BY order_id, customer_id, amount, paid, refunded
