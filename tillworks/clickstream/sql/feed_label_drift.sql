WITH vocabularies(feed, field, known) AS (
    VALUES ('logins', 'device', ['mobile', 'desktop', 'tablet']),
           ('logins', 'browser', ['Chrome', 'Firefox', 'Safari', 'Edge']),
           ('logins', 'referrer', ['google', 'direct', 'social', 'email_campaign', 'ad']),
           ('logins', 'geo_location', ['US', 'IN', 'UK', 'CA', 'DE']),
           ('checkouts', 'payment_method', ['card', 'upi', 'netbanking', 'cod'])
),
cells AS (
    SELECT ds, unnest(['device', 'browser', 'referrer', 'geo_location']) AS field,
           unnest([device, browser, referrer, geo_location]) AS cell
    FROM feed_logins
    UNION ALL SELECT ds, 'payment_method', payment_method FROM feed_checkouts
),
counts AS (
    SELECT feed, field, ds, label,
           count(*) FILTER (if(cell IN known, cell, '?') = label) + 0.5::DOUBLE AS n
    FROM cells JOIN vocabularies USING (field), unnest(known || ['?']) labels(label)
    GROUP BY ALL
),
shares AS (
    SELECT feed, field, ds, n / sum(n) OVER of_day AS share,
           earlier / sum(earlier) OVER of_day AS usual
    FROM (SELECT *, (SELECT sum(n) FROM counts e
                     WHERE e.field = c.field AND e.label = c.label AND c.ds - e.ds BETWEEN 1 AND 7)
                        AS earlier
          FROM counts c)
    WINDOW of_day AS (PARTITION BY field, ds)
)
SELECT feed, field, ds, sum((share - usual) * ln(share / usual)) AS drift
FROM shares
GROUP BY ALL
