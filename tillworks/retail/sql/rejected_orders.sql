-- uses: surviving_orders, silver_customers, silver_products
SELECT *,
       if(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL, 'null_key', 'duplicate')
           AS reason
FROM (SELECT order_id, customer_id, product_id FROM raw_orders
      EXCEPT ALL
      SELECT order_id, customer_id, product_id FROM surviving_orders)
UNION ALL
SELECT *
FROM (SELECT order_id, customer_id, product_id,
             CASE WHEN quantity > 0 IS NOT TRUE THEN 'bad_quantity'
                  WHEN order_amount >= 0 IS NOT TRUE THEN 'bad_amount'
                  WHEN customer_id NOT IN (SELECT customer_id FROM silver_customers)
                  THEN 'no_customer'
                  WHEN product_id NOT IN (SELECT product_id FROM silver_products) THEN 'no_product'
             END AS reason
      FROM surviving_orders)
WHERE reason IS NOT NULL
