WITH paired AS (
    SELECT 'login_to_view' AS step, v.user_id, view_time AS happened, login_time AS since
    FROM feed_views v
    ASOF LEFT JOIN feed_logins l ON l.user_id = v.user_id AND view_time >= login_time
    UNION ALL
    SELECT 'cart_to_checkout', c.user_id, checkout_time, view_time
    FROM feed_checkouts c
    ASOF LEFT JOIN (FROM feed_views WHERE added_to_cart) v
        ON v.user_id = c.user_id AND checkout_time >= view_time
)
SELECT step,
       floor(epoch(happened - since) / 60)::BIGINT AS minutes,
       count(*) AS n_events, count(*) / sum(count(*)) OVER (PARTITION BY step) AS share
FROM paired
WHERE user_id IS NOT NULL AND happened IS NOT NULL
GROUP BY step, minutes
