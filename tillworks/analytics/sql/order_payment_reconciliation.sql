-- uses: valid_orders, silver_payments
WITH totals AS (
    SELECT order_id, order_amount, count(payment_id) AS n_payments,
           round(sum(CASE status WHEN 'paid' THEN amount WHEN 'refunded' THEN -amount ELSE 0 END),
                 2) + 0 AS net_paid,
           round(order_amount - net_paid, 2) + 0 AS balance, bool_or(status = 'refunded') AS refund
    FROM valid_orders
    LEFT JOIN (SELECT *, lower(trim(payment_status, ' ')) AS status FROM silver_payments)
        USING (order_id)
    GROUP BY order_id, order_amount
)
SELECT * EXCLUDE (refund),
       CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
            WHEN refund THEN 'refunded' WHEN net_paid = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS outcome
FROM totals
