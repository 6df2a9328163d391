-- uses: valid_orders
SELECT *,
       items_per_order / max(items_per_order) FILTER (discount_percent = 0)
           OVER (PARTITION BY category) AS item_lift
FROM (SELECT category,
             if(discount BETWEEN 0 AND 1, floor(discount * 100 / 5 + 0.5) * 5, NULL)::INTEGER
                 AS discount_percent,
             count(*) AS total_orders, fsum(order_amount) AS revenue,
             avg(quantity) AS items_per_order,
             favg(order_amount - quantity * cost) AS margin_per_order
      FROM valid_orders
      GROUP BY ALL)
