SELECT *
FROM feed_views
WHERE added_to_cart AND view_time::DATE BETWEEN DATE '2025-12-01' AND DATE '2025-12-05'
