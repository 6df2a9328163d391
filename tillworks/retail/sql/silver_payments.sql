-- uses: valid_orders, clean_payments
SELECT order_id, * EXCLUDE (order_id)
FROM clean_payments
WHERE order_id IN (SELECT order_id FROM valid_orders)
