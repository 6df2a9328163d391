WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, view_time) - to_hours(back) AS window_start, product_id,
           count(*) AS n_views, count(*) FILTER (added_to_cart) AS n_carts
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM feed_views)
    WHERE view_time IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_views DESC, product_id)::INTEGER
           AS position,
       product_id, n_views, n_carts
FROM counts
QUALIFY position <= 10
