WITH sessions AS (
    SELECT date_trunc('second', login_time) AS opens, opens + to_seconds(session_duration) AS closes
    FROM feed_logins
    WHERE login_time IS NOT NULL
),
readings AS (
    SELECT moment, count(*) AS n_open
    FROM (SELECT opens AS moment FROM sessions
          UNION
          SELECT unnest(generate_series(date_trunc('hour', opens), closes, INTERVAL 1 HOUR))
          FROM sessions)
    JOIN sessions ON opens <= moment AND moment < closes
    GROUP BY moment
),
peaks AS (
    SELECT date_trunc('hour', moment) AS hour, max(n_open) AS peak_sessions,
           first(moment ORDER BY n_open DESC, moment) AS peak_at
    FROM readings
    GROUP BY ALL
)
SELECT hour, coalesce(n_logins, 0) AS n_logins, coalesce(peak_sessions, 0) AS peak_sessions, peak_at
FROM (SELECT date_trunc('hour', opens) AS hour, count(*) AS n_logins FROM sessions GROUP BY ALL)
FULL JOIN peaks USING (hour)
