-- uses: valid_orders
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT customer_id, order_date, product_id
          FROM valid_orders
          WHERE order_date IS NOT NULL)
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b
    FROM baskets a JOIN baskets b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, n_both / n_a AS confidence,
       n_both * (SELECT count(DISTINCT (customer_id, order_date)) FROM baskets) / (n_a * n_b)
           AS lift
FROM pairs
WHERE n_both >= 2
