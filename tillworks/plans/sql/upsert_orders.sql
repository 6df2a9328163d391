-- uses: typed_order_rows
SELECT *
FROM (SELECT DISTINCT ON (order_id) *
      FROM typed_order_rows
      ORDER BY order_id, delivered_on DESC NULLS LAST, customer_id, product_id, order_date,
               quantity, discount, order_amount)
WHERE quantity > 0 AND order_amount >= 0
