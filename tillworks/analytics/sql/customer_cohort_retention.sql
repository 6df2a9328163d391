-- uses: valid_orders
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM valid_orders
    WHERE order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(order_amount) AS revenue
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
