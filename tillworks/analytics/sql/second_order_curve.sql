-- uses: valid_orders
WITH waits AS (
    SELECT (coalesce(order_days[2], DATE '2026-01-01') - order_days[1])::INTEGER AS days,
           len(order_days) > 1 AS came_back
    FROM (SELECT list(DISTINCT order_date ORDER BY order_date) AS order_days
          FROM valid_orders
          WHERE order_date < DATE '2026-01-01'
          GROUP BY customer_id)
)
SELECT *, 1 - product(1 - n_came_back / n_watched) OVER (ORDER BY days) AS share_back
FROM (SELECT days, count(*) FILTER (came_back) AS n_came_back,
             count(*) FILTER (NOT came_back) AS n_not_yet,
             (SELECT count(*) FROM waits longer WHERE longer.days >= waits.days) AS n_watched
      FROM waits
      GROUP BY days)
