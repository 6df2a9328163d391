-- uses: valid_orders, silver_payments
WITH debts AS (
    SELECT customer_id, DATE '2026-01-01' - order_date AS age,
           round(order_amount - (SELECT coalesce(fsum(amount), 0)
                                 FROM silver_payments p
                                 WHERE p.order_id = o.order_id
                                   AND (payment_date < DATE '2026-01-01') IS NOT FALSE
                                   AND lower(trim(payment_status, ' ')) = 'paid'), 2) AS debt
    FROM valid_orders o
    WHERE (order_date < DATE '2026-01-01') IS NOT FALSE
)
SELECT customer_id, count(*) AS open_orders,
       round(fsum(if(age <= 30, debt, 0)), 2) AS owed_1_30_days,
       round(fsum(if(age BETWEEN 31 AND 60, debt, 0)), 2) AS owed_31_60_days,
       round(fsum(if(age BETWEEN 61 AND 90, debt, 0)), 2) AS owed_61_90_days,
       round(fsum(if(age > 90, debt, 0)), 2) AS owed_over_90_days,
       round(fsum(if(age IS NULL, debt, 0)), 2) AS owed_undated, round(fsum(debt), 2) AS owed
FROM debts
WHERE debt > 0
GROUP BY customer_id
