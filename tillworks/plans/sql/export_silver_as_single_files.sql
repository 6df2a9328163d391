-- uses: silver_orders, silver_payments
SELECT unnest(['prefixed', 'clean']) AS layout, unnest(['silver_' || name, name]) AS folder,
       1 AS n_files, row_count, money_total
FROM (SELECT 'customers', count(*), NULL::DOUBLE FROM silver_customers
      UNION ALL SELECT 'products', count(*), sum(price) FROM silver_products
      UNION ALL SELECT 'orders', count(*), sum(order_amount) FROM silver_orders
      UNION ALL SELECT 'payments', count(*), sum(amount) FROM silver_payments
) totals(name, row_count, money_total)
