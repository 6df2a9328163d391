-- uses: silver_orders, silver_payments, invalid_payments
SELECT 'customers' AS table_name, 'bronze' AS stage, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'customers', 'silver', count(*) FROM silver_customers
UNION ALL SELECT 'products', 'bronze', count(*) FROM raw_products
UNION ALL SELECT 'products', 'silver', count(*) FROM silver_products
UNION ALL SELECT 'orders', 'bronze', count(*) FROM raw_orders
UNION ALL SELECT 'orders', 'clean', count(*) FROM clean_orders
UNION ALL SELECT 'orders', 'with_customer', count(*)
          FROM clean_orders JOIN silver_customers USING (customer_id)
UNION ALL SELECT 'orders', 'silver', count(*) FROM silver_orders
UNION ALL SELECT 'payments', 'bronze', count(*) FROM raw_payments
UNION ALL SELECT 'payments', 'clean', count(*) FROM clean_payments
UNION ALL SELECT 'payments', 'invalid', count(*) FROM invalid_payments
UNION ALL SELECT 'payments', 'silver', count(*) FROM silver_payments
