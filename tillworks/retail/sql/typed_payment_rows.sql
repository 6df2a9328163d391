-- Raw payments that have both their ids, with their cells converted.
SELECT order_id, payment_id,
       try_cast(regexp_extract(
           regexp_extract(payment_date, '^[[:space:]]*(\d{4}(-\d\d?){0,2})([ T]|[[:space:]]*$)', 1)
               || '-1-1',
           '^\d+-\d+-\d+') AS DATE) AS payment_date,
       try_cast(regexp_extract(
           amount,
           '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)[[:space:]]*$',
           1) AS DOUBLE) AS amount,
       payment_method, payment_status
FROM raw_payments
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL
