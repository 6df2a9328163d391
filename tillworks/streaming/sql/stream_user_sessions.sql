WITH gaps AS (
    SELECT *, epoch(view_time - lag(view_time) OVER (PARTITION BY user_id ORDER BY view_time))
               AS gap
    FROM feed_views
    WHERE user_id IS NOT NULL AND view_time IS NOT NULL
)
SELECT user_id, min(view_time) AS session_start, max(view_time) AS session_end,
       count(*) AS n_views, count(*) FILTER (added_to_cart) AS n_carts,
       coalesce(sum(time_on_page), 0)::BIGINT AS seconds_on_page
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY view_time)
                 AS session_no
      FROM gaps)
GROUP BY user_id, session_no
