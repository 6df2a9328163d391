-- uses: surviving_orders
SELECT * FROM surviving_orders WHERE quantity > 0 AND order_amount >= 0
