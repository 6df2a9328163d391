-- uses: clean_orders, upsert_orders, typed_order_rows
SELECT 'insert' AS change, *, NULL::VARCHAR AS changed_columns
FROM upsert_orders ANTI JOIN clean_orders USING (order_id)
UNION ALL
SELECT 'update', a.*,
       concat_ws(',', if(a.customer_id <> b.customer_id, 'customer_id', NULL),
                 if(a.product_id <> b.product_id, 'product_id', NULL),
                 if(a.order_date IS DISTINCT FROM b.order_date, 'order_date', NULL),
                 if(a.quantity <> b.quantity, 'quantity', NULL),
                 if(a.discount IS DISTINCT FROM b.discount, 'discount', NULL),
                 if(a.order_amount <> b.order_amount, 'order_amount', NULL)) AS changed
FROM upsert_orders a JOIN clean_orders b USING (order_id)
WHERE changed <> ''
UNION ALL
SELECT 'delete', b.*,
       (SELECT max(delivered_on) FROM typed_order_rows t WHERE t.order_id = b.order_id), NULL
FROM clean_orders b ANTI JOIN upsert_orders USING (order_id)
