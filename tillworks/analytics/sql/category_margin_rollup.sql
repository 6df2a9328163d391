-- uses: valid_orders
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
                                            ELSE 'total' END AS level,
       category, subcategory, count(*) AS total_orders, sum(order_amount) AS revenue,
       sum(quantity * cost) AS cost_of_goods, round(revenue - cost_of_goods, 2) + 0 AS margin,
       margin / nullif(revenue, 0) AS margin_rate
FROM valid_orders
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
