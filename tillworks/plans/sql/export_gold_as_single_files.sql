-- uses: build_gold
SELECT table_name AS folder, 1 AS n_files, row_count, column_names, money_total
FROM build_gold
JOIN (VALUES
    ('daily_sales', 'average_order_value,order_day,total_items,total_orders,total_revenue'),
    ('product_performance', 'average_order_value,category,product_id,product_name,total_orders,'
                            || 'total_quantity,total_revenue'),
    ('customer_analytics', 'average_order_value,customer_id,total_items,total_orders,total_spend'),
    ('category_sales', 'average_order_value,category,total_orders,total_quantity,total_revenue'),
    ('payment_analytics', 'payment_method,payment_status,total_orders,total_payment_amount'),
    ('overall_kpi', 'aov,total_customers,total_items,total_orders,total_products,total_revenue')
) layouts(table_name, column_names) USING (table_name)
