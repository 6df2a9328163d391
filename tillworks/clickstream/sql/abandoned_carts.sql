SELECT v.user_id, view_time, product_id,
       min(checkout_time) FILTER (epoch(checkout_time - view_time) > 900) AS next_checkout_time
FROM feed_views v
LEFT JOIN (FROM feed_checkouts WHERE abandoned_cart IS NOT TRUE) c ON c.user_id = v.user_id
WHERE added_to_cart AND v.user_id IS NOT NULL AND view_time IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (epoch(checkout_time - view_time) BETWEEN 300 AND 900) = 0
