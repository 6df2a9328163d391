-- uses: silver_payments
WITH tries AS (
    SELECT order_id, payment_date, amount, lower(trim(payment_method, ' ')) AS method,
           lower(trim(payment_status, ' ')) AS status,
           row_number() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS try_no
    FROM silver_payments
    WHERE payment_date IS NOT NULL
),
later_paid AS (
    SELECT DISTINCT ON (order_id) * FROM tries WHERE try_no > 1 AND status = 'paid'
    ORDER BY order_id, try_no
)
SELECT f.method AS first_method, count(*) AS n_orders,
       count(*) FILTER (f.status = 'failed') AS n_failed, count(r.order_id) AS n_recovered,
       count(r.order_id) FILTER (r.method IS DISTINCT FROM f.method) AS n_switched,
       coalesce(sum(r.amount), 0) AS recovered_amount,
       avg(r.payment_date - f.payment_date) AS mean_days_to_recover
FROM tries f LEFT JOIN later_paid r ON r.order_id = if(f.status = 'failed', f.order_id, NULL)
WHERE f.try_no = 1
GROUP BY f.method
