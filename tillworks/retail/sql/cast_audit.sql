WITH cells AS (
    SELECT 'products' AS table_name, unnest(['price', 'cost']) AS column_name,
           unnest([price, cost]) AS cell
    FROM raw_products
    UNION ALL
    SELECT 'orders', unnest(['order_date', 'quantity', 'discount', 'order_amount']),
           unnest([order_date, quantity, discount, order_amount])
    FROM raw_orders
    UNION ALL
    SELECT 'payments', unnest(['payment_date', 'amount']), unnest([payment_date, amount])
    FROM raw_payments
),
checked AS (
    SELECT *,
           regexp_extract(cell, '^[[:space:]]*(\d{4}(-\d\d?){0,2})([ T]|[[:space:]]*$)', 1) AS day,
           try_cast(regexp_extract(
               cell,
               '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)[[:space:]]*$',
               1) AS DOUBLE) AS number,
           CASE WHEN ends_with(column_name, 'date')
                THEN try_cast(regexp_extract(day || '-1-1', '^\d+-\d+-\d+') AS DATE) IS NULL
                WHEN column_name = 'quantity' THEN try_cast(trunc(number) AS INTEGER) IS NULL
                ELSE number IS NULL
           END AS lost
    FROM cells
)
SELECT table_name, column_name, count(lost) AS n_rows, count(lost) - count(cell) AS n_null,
       count(cell) FILTER (lost) AS n_unreadable, min(cell) FILTER (lost) AS example
FROM (VALUES ('products', 'price'), ('products', 'cost'), ('orders', 'order_date'),
             ('orders', 'quantity'), ('orders', 'discount'), ('orders', 'order_amount'),
             ('payments', 'payment_date'), ('payments', 'amount')) audited(table_name, column_name)
LEFT JOIN checked USING (table_name, column_name)
GROUP BY ALL
