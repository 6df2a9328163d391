-- The records of all three feeds in one list.
SELECT 'logins' AS feed, ds, user_id, login_time AS event_time FROM feed_logins
UNION ALL SELECT 'views', ds, user_id, view_time FROM feed_views
UNION ALL SELECT 'checkouts', ds, user_id, checkout_time FROM feed_checkouts
