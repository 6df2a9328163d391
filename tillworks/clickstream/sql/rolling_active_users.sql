WITH active AS (
    SELECT DISTINCT user_id, login_time::DATE AS day,
           min(login_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM feed_logins
    WHERE user_id IS NOT NULL AND login_time IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_day
    FROM active
)
SELECT activity_day, count(DISTINCT user_id) FILTER (day = activity_day) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_day = activity_day) AS first_seen
FROM days LEFT JOIN active ON day BETWEEN activity_day - 27 AND activity_day
GROUP BY activity_day
