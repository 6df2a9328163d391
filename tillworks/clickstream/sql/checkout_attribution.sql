WITH logins AS (
    SELECT DISTINCT ON (user_id, login_time) *
    FROM feed_logins
    WHERE login_time IS NOT NULL
    ORDER BY user_id, login_time, referrer, device
)
SELECT c.ds, c.user_id, checkout_time, total_value, login_time, referrer, device
FROM feed_checkouts c
ASOF LEFT JOIN logins l ON l.user_id = c.user_id AND checkout_time >= login_time
