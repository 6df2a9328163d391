-- uses: funnel_paths
SELECT dimension, segment, count(DISTINCT login_no) AS n_logins,
       count(DISTINCT login_no) FILTER (view_time IS NOT NULL) AS n_viewed,
       count(DISTINCT login_no) FILTER (added_to_cart) AS n_carted,
       count(DISTINCT login_no) FILTER (checkout_time IS NOT NULL) AS n_checked_out,
       n_checked_out / n_logins AS conversion
FROM (SELECT *, unnest(['device', 'browser', 'referrer', 'geo_location']) AS dimension,
             unnest([device, browser, referrer, geo_location]) AS segment
      FROM funnel_paths)
GROUP BY dimension, segment
