-- uses: upload_lines
WITH sound AS (
    SELECT * REPLACE (if(malformed, NULL, cells) AS cells)
    FROM upload_lines
    WHERE entity = 'orders' AND line_no > 0
),
bound AS (
    SELECT file_id, line_no, malformed,
           cells[list_position(header, 'order_id')] AS order_id,
           cells[list_position(header, 'customer_id')] AS customer_id,
           cells[list_position(header, 'product_id')] AS product_id,
           cells[list_position(header, 'order_date')] AS order_date,
           cells[list_position(header, 'quantity')] AS quantity,
           cells[list_position(header, 'discount')] AS discount,
           cells[list_position(header, 'order_amount')] AS order_amount
    FROM sound
),
numbers AS (
    SELECT file_id, line_no, malformed,
           try_cast(regexp_extract(COLUMNS(['order_id', 'customer_id', 'product_id']),
                                   '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT),
           regexp_extract(order_date, '^[[:space:]]*(\d{4}(-\d\d?){0,2})([ T]|[[:space:]]*$)', 1)
               AS day,
           try_cast(regexp_extract(
               COLUMNS(['quantity', 'discount', 'order_amount']),
               '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)[[:space:]]*$',
               1) AS DOUBLE)
    FROM bound
)
SELECT file_id, line_no, order_id, customer_id, product_id,
       try_cast(regexp_extract(day || '-1-1', '^\d+-\d+-\d+') AS DATE) AS order_date,
       try_cast(trunc(quantity) AS INTEGER) AS quantity, discount, order_amount, malformed
FROM numbers
