WITH records AS (
    SELECT 'logins' AS feed, user_id, login_time AS happened, ds,
           to_json(struct_pack(*COLUMNS(* EXCLUDE ds))) AS content
    FROM feed_logins
    UNION ALL
    SELECT 'views', user_id, view_time, ds, to_json(struct_pack(*COLUMNS(* EXCLUDE ds)))
    FROM feed_views
    UNION ALL
    SELECT 'checkouts', user_id, checkout_time, ds, to_json(struct_pack(*COLUMNS(* EXCLUDE ds)))
    FROM feed_checkouts
),
marked AS (
    SELECT *, happened::DATE AS event_day, user_id IS NULL OR happened IS NULL AS unusable,
           row_number() OVER (PARTITION BY feed, content ORDER BY ds) = 1 AND NOT unusable AS counts
    FROM records
)
SELECT feed, event_day, count(*) FILTER (counts) AS n_events,
       count(DISTINCT user_id) FILTER (counts) AS n_users,
       count(*) FILTER (counts AND ds > event_day) AS n_late,
       count(*) FILTER (unusable) AS n_quarantined
FROM marked
GROUP BY feed, event_day
