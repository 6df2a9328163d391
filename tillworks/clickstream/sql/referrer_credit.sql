WITH shares AS (
    SELECT CASE WHEN login_time IS NULL THEN 'unattributed'
                WHEN referrer IN ('google', 'direct', 'social', 'email_campaign', 'ad')
                THEN referrer
                ELSE 'other' END AS referrer,
           1 / count(*) OVER (PARTITION BY checkout_no) AS share, total_value
    FROM (SELECT row_number() OVER () AS checkout_no, *
          FROM feed_checkouts
          WHERE abandoned_cart IS NOT TRUE) c
    LEFT JOIN feed_logins l
        ON l.user_id = c.user_id
        AND login_time BETWEEN checkout_time - INTERVAL 7 DAY AND checkout_time
)
SELECT referrer, fsum(share) AS credited_checkouts,
       fsum(share * coalesce(total_value, 0)) AS credited_value
FROM shares
GROUP BY referrer
