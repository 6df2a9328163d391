-- Raw orders and later deliveries that have all their ids, with their cells converted.
WITH numbers AS (
    SELECT order_id, customer_id, product_id, delivered_on,
           regexp_extract(order_date, '^[[:space:]]*(\d{4}(-\d\d?){0,2})([ T]|[[:space:]]*$)', 1)
               AS day,
           try_cast(regexp_extract(
               COLUMNS(['quantity', 'discount', 'order_amount']),
               '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)[[:space:]]*$',
               1) AS DOUBLE)
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT order_id, customer_id, product_id,
       try_cast(regexp_extract(day || '-1-1', '^\d+-\d+-\d+') AS DATE) AS order_date,
       try_cast(trunc(quantity) AS INTEGER) AS quantity, discount, order_amount, delivered_on
FROM numbers
