-- Every path from a login, with a number that tells equal logins apart.
SELECT l.*, view_time, product_id, added_to_cart, checkout_time, total_value
FROM (SELECT row_number() OVER () AS login_no, * FROM feed_logins) l
LEFT JOIN feed_views v
    ON v.user_id = l.user_id AND epoch(view_time - login_time) BETWEEN 60 AND 600
LEFT JOIN feed_checkouts c
    ON c.user_id = if(added_to_cart, v.user_id, NULL)
    AND epoch(checkout_time - view_time) BETWEEN 300 AND 900
