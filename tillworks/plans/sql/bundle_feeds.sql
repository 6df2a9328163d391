-- uses: feed_events
SELECT a.ds, array_name, count(e.ds) AS n_records, count(DISTINCT user_id) AS n_users,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT ds, unnest(['logins', 'views', 'checkouts']) AS feed,
             unnest(['login_users', 'product_users', 'checkout_users']) AS array_name
      FROM (SELECT DISTINCT ds FROM feed_events)) a
LEFT JOIN feed_events e ON e.ds = a.ds AND e.feed = a.feed
GROUP BY ALL
