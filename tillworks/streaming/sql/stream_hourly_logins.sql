SELECT date_trunc('hour', login_time) AS window_start, device, count(*) AS n_logins,
       count(*) FILTER (is_new_user) AS n_new_users, avg(session_duration) AS mean_session_duration
FROM (SELECT DISTINCT * EXCLUDE (ds) FROM feed_logins WHERE login_time IS NOT NULL)
GROUP BY ALL
