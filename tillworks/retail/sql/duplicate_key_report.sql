WITH raw_rows AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, to_json(r) AS cells
    FROM raw_customers r
    UNION ALL SELECT 'products', product_id, to_json(r) FROM raw_products r
    UNION ALL SELECT 'orders', order_id, to_json(r) FROM raw_orders r
    UNION ALL SELECT 'payments', payment_id, to_json(r) FROM raw_payments r
),
repeated AS (
    SELECT table_name, key_value, count(*) AS n_rows, list(DISTINCT cells) AS versions
    FROM raw_rows
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT table_name, key_value, n_rows, len(versions) AS n_versions,
       coalesce(array_to_string(
           [name FOR name IN json_keys(versions[1])
            IF list_unique([json_extract(v, name) FOR v IN versions]) > 1],
           ','), '') AS differing_columns
FROM repeated
