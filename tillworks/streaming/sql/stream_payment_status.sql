-- uses: typed_payment_rows
SELECT DISTINCT ON (order_id) *
FROM typed_payment_rows
WHERE amount >= 0
ORDER BY order_id, payment_date DESC NULLS LAST, payment_id DESC, amount, payment_method,
         payment_status
