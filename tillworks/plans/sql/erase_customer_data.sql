-- uses: clean_orders, silver_customers
WITH stored AS (
    SELECT 'bronze' AS place, * FROM raw_customers
    UNION ALL
    SELECT unnest(['silver', 'prefixed', 'clean']), * FROM silver_customers
),
active AS (SELECT DISTINCT customer_id, true AS stays FROM clean_orders WHERE year(order_date) >= 2025)
SELECT place, customer_id,
       if(stays OR customer_id IS NULL, COLUMNS('name|email|city|state|country'), NULL)
FROM stored
LEFT JOIN active USING (customer_id)
