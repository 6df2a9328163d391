-- uses: csv_infer_types
WITH schemas(entity, expected) AS (
    VALUES ('customers', ['customer_id', 'customer_name', 'email', 'city', 'state', 'country']),
           ('products', ['product_id', 'product_name', 'category', 'subcategory', 'price', 'cost']),
           ('orders', ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity',
                       'discount', 'order_amount']),
           ('payments', ['payment_id', 'order_id', 'payment_date', 'amount', 'payment_method',
                         'payment_status'])
),
checked AS (
    SELECT file_id, coalesce(column_name, '') AS name,
           CASE WHEN n_values = 0 THEN true
                WHEN ends_with(name, '_id') OR name = 'quantity' THEN data_type IN ('int', 'bigint')
                WHEN name IN ('price', 'cost', 'discount', 'order_amount', 'amount')
                THEN data_type IN ('int', 'bigint', 'double')
                WHEN ends_with(name, '_date') THEN data_type = 'date'
                ELSE true
           END AS fits
    FROM csv_infer_types
),
headers AS (
    SELECT file_id, list(DISTINCT name) AS names, list(DISTINCT name) FILTER (NOT fits) AS misfits
    FROM checked
    GROUP BY file_id
),
drift AS (
    SELECT file_id, entity, names IS NOT NULL AS has_header,
           [n FOR n IN coalesce(names, []) IF NOT list_contains(expected, n)] AS added,
           [n FOR n IN expected IF NOT list_contains(coalesce(names, []), n)] AS missing,
           [n FOR n IN coalesce(misfits, []) IF list_contains(expected, n)] AS retyped
    FROM csv_files JOIN schemas USING (entity) LEFT JOIN headers USING (file_id)
)
SELECT file_id, entity,
       coalesce(array_to_string(list_sort(COLUMNS(['added', 'missing', 'retyped'])), ','), ''),
       has_header AND len(drift.added) = 0 AND len(drift.retyped) = 0 AS accepted
FROM drift
