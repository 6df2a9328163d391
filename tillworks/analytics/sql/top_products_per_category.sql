-- uses: valid_orders
WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id,
           sum(order_amount) AS amount, round(amount, 2) AS revenue
    FROM valid_orders
    WHERE order_date IS NOT NULL
    GROUP BY order_month, category, product_id
)
SELECT order_month, category,
       row_number() OVER (w ORDER BY revenue DESC, product_id)::INTEGER AS position,
       product_id, revenue, revenue / nullif(sum(amount) OVER w, 0) AS revenue_share
FROM sold
WINDOW w AS (PARTITION BY order_month, category)
QUALIFY position <= 3
