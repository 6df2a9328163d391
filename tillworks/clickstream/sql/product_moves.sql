SELECT src, product_id AS dst
FROM (SELECT product_id, lag(product_id) OVER w AS src,
             epoch(view_time - lag(view_time) OVER w) AS gap
      FROM (SELECT DISTINCT user_id, view_time, product_id FROM feed_views)
      WHERE user_id IS NOT NULL AND view_time IS NOT NULL AND product_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY view_time, product_id))
WHERE gap <= 1800 AND src <> product_id
