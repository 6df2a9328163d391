-- uses: daily_sales, product_performance, customer_analytics
-- uses: category_sales, payment_analytics, overall_kpi
SELECT table_name, row_count, orders_total::BIGINT AS orders_total, money_total
FROM (SELECT 'daily_sales', count(*), sum(total_orders), sum(total_revenue) FROM daily_sales
      UNION ALL SELECT 'product_performance', count(*), sum(total_orders), sum(total_revenue)
                FROM product_performance
      UNION ALL SELECT 'customer_analytics', count(*), sum(total_orders), sum(total_spend)
                FROM customer_analytics
      UNION ALL SELECT 'category_sales', count(*), sum(total_orders), sum(total_revenue)
                FROM category_sales
      UNION ALL SELECT 'payment_analytics', count(*), sum(total_orders), sum(total_payment_amount)
                FROM payment_analytics
      UNION ALL SELECT 'overall_kpi', count(*), sum(total_orders), sum(total_revenue)
                FROM overall_kpi
) totals(table_name, row_count, orders_total, money_total)
