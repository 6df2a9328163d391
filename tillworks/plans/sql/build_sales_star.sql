-- A first build numbers the versions and the products in the order of their ids.
-- uses: customer_history, silver_products, upsert_orders
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, valid_from NULLS FIRST) AS customer_key
    FROM customer_history
),
products AS (SELECT *, row_number() OVER (ORDER BY product_id) AS product_key FROM silver_products)
SELECT DISTINCT ON (order_id)
       order_id, customer_key, product_key, order_date, quantity, order_amount,
       customer_id, valid_from, city, state, country, product_id, category
FROM upsert_orders
JOIN versions USING (customer_id)
JOIN products USING (product_id)
ORDER BY order_id, if(valid_from <= order_date, valid_from, NULL) DESC NULLS LAST, customer_key
