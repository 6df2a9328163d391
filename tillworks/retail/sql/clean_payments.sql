-- uses: typed_payment_rows
SELECT payment_id, * EXCLUDE (payment_id)
FROM (SELECT DISTINCT ON (payment_id) *
      FROM typed_payment_rows
      ORDER BY payment_id, order_id, payment_date, amount, payment_method, payment_status)
WHERE amount >= 0
