-- uses: valid_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INTEGER AS recency_days,
             count(*) AS frequency, round(sum(order_amount), 2) AS monetary
      FROM valid_orders
      WHERE order_date < DATE '2026-01-01'
      GROUP BY customer_id)
