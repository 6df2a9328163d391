-- uses: valid_orders, clean_payments
SELECT payment_id, order_id, amount,
       if(order_id IN (SELECT order_id FROM raw_orders), 'order_rejected', 'orphan') AS reason
FROM clean_payments ANTI JOIN valid_orders USING (order_id)
