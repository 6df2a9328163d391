-- The smallest copy of each raw order, valid or not.
-- uses: typed_order_rows
SELECT DISTINCT ON (order_id) * EXCLUDE (delivered_on)
FROM typed_order_rows
WHERE delivered_on IS NULL
ORDER BY order_id, customer_id, product_id, order_date, quantity, discount, order_amount
