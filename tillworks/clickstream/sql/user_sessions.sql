WITH events AS (
    SELECT 'logins' AS feed, user_id, login_time AS t, NULL::DOUBLE AS total_value
    FROM (SELECT DISTINCT * EXCLUDE (ds) FROM feed_logins)
    UNION ALL
    SELECT 'views', user_id, view_time, NULL FROM (SELECT DISTINCT * EXCLUDE (ds) FROM feed_views)
    UNION ALL
    SELECT 'checkouts', user_id, checkout_time, total_value
    FROM (SELECT DISTINCT * EXCLUDE (ds) FROM feed_checkouts)
),
gaps AS (
    SELECT *, epoch(t - lag(t) OVER (PARTITION BY user_id ORDER BY t)) AS gap
    FROM events
    WHERE user_id IS NOT NULL AND t IS NOT NULL
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end,
       count(*) FILTER (feed = 'logins') AS n_logins, count(*) FILTER (feed = 'views') AS n_views,
       count(*) FILTER (feed = 'checkouts') AS n_checkouts,
       round(coalesce(sum(total_value), 0), 2) + 0 AS checkout_value
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY t) AS session_no
      FROM gaps)
GROUP BY user_id, session_no
