WITH records AS (
    SELECT 'logins' AS feed, ds, to_json(r) AS whole_row, login_time AS event_time,
           session_duration NOT BETWEEN 30 AND 600 AS out_of_range,
           device NOT IN ('mobile', 'desktop', 'tablet')
               OR browser NOT IN ('Chrome', 'Firefox', 'Safari', 'Edge')
               OR referrer NOT IN ('google', 'direct', 'social', 'email_campaign', 'ad')
               OR geo_location NOT IN ('US', 'IN', 'UK', 'CA', 'DE') AS unknown_label
    FROM feed_logins r
    UNION ALL
    SELECT 'views', ds, to_json(r), view_time,
           time_on_page NOT BETWEEN 5 AND 180 OR scroll_depth_percent NOT BETWEEN 10 AND 100
               OR clicked_recommendations NOT BETWEEN 0 AND 5,
           false
    FROM feed_views r
    UNION ALL
    SELECT 'checkouts', ds, to_json(r), checkout_time,
           items_in_cart NOT BETWEEN 1 AND 4 OR total_value NOT BETWEEN 20 AND 500,
           payment_method NOT IN ('card', 'upi', 'netbanking', 'cod')
    FROM feed_checkouts r
)
SELECT feed, ds, count(*) AS n_records, count(*) - count(DISTINCT whole_row) AS n_repeats,
       count(*) FILTER (list_contains(json_type(whole_row, '$.*'), 'NULL')) AS n_incomplete,
       count(*) FILTER (event_time < ds) AS n_late,
       count(*) FILTER (out_of_range) AS n_out_of_range,
       count(*) FILTER (unknown_label) AS n_unknown_label
FROM records
GROUP BY ALL
