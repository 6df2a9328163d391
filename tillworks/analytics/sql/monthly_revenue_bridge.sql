-- uses: valid_orders
WITH spent AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, fsum(order_amount) AS spend
    FROM valid_orders
    WHERE order_date < DATE '2026-01-01'
    GROUP BY ALL
),
compared AS (
    FROM (SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM spent)
    FULL JOIN (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, spend AS earlier
               FROM spent)
        USING (customer_id, month)
)
SELECT month, coalesce(COLUMNS(* EXCLUDE (month)), 0)
FROM (SELECT month, fsum(earlier) AS previous_revenue, fsum(spend) FILTER (is_new) AS new,
             fsum(spend) FILTER (NOT is_new AND earlier IS NULL) AS returned,
             fsum(spend - earlier) FILTER (spend > earlier) AS growing,
             fsum(earlier - spend) FILTER (spend < earlier) AS shrinking,
             fsum(earlier) FILTER (spend IS NULL) AS lapsed, fsum(spend) AS revenue
      FROM compared
      WHERE month < DATE '2026-01-01'
      GROUP BY month)
