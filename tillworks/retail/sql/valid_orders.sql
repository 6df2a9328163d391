-- Clean orders of known customers and products, with all columns of both.
-- uses: clean_orders, silver_customers, silver_products
SELECT *
FROM clean_orders
JOIN silver_customers USING (customer_id)
JOIN silver_products USING (product_id)
