-- uses: valid_orders
WITH daily AS (
    SELECT category, order_date AS order_day, sum(order_amount) AS revenue
    FROM valid_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.category, d.order_day, d.revenue,
       sum(p.revenue) FILTER (p.order_day > d.order_day - 7) / 7 AS average_7d,
       sum(p.revenue) FILTER (p.order_day >= date_trunc('month', d.order_day)) AS month_to_date,
       d.revenue / nullif(sum(p.revenue) FILTER (p.order_day = d.order_day - 7), 0) AS week_ratio
FROM daily d
JOIN daily p
    ON p.category IS NOT DISTINCT FROM d.category
    AND p.order_day BETWEEN d.order_day - 31 AND d.order_day
GROUP BY d.category, d.order_day, d.revenue
