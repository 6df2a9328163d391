-- uses: feed_events
SELECT ds, count(*) FILTER (feed = 'logins') AS n_logins,
       count(*) FILTER (feed = 'views') AS n_views, count(*) FILTER (feed = 'carts') AS n_carts,
       count(*) FILTER (feed = 'checkouts') AS n_checkouts,
       n_views / nullif(n_logins, 0) AS views_per_login,
       n_carts / nullif(n_views, 0) AS carts_per_view,
       n_checkouts / nullif(n_carts, 0) AS checkouts_per_cart
FROM (SELECT feed, ds FROM feed_events
      UNION ALL
      SELECT 'carts', ds FROM feed_views WHERE added_to_cart)
GROUP BY ds
