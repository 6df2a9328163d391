SELECT v.user_id, view_time, product_id, checkout_time, total_value
FROM feed_views v
LEFT JOIN feed_checkouts c
    ON c.user_id = v.user_id AND epoch(checkout_time - view_time) BETWEEN 300 AND 900
WHERE added_to_cart AND v.user_id IS NOT NULL AND view_time IS NOT NULL
