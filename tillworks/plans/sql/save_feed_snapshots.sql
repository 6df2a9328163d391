-- uses: envelope_objects
WITH sizes AS (
    SELECT strftime(e.run_at, '%Y%m%d_%H%M%S') AS snapshot, document IS NOT NULL AS saved,
           [coalesce(json_array_length(document, name), 0)
            FOR name IN ['login_users', 'product_page_users', 'product_users', 'checkout_users']]
               AS n
    FROM feed_envelopes e LEFT JOIN envelope_objects USING (envelope_id)
)
SELECT snapshot, count(*) FILTER (saved) AS n_saved, count(*) FILTER (NOT saved) AS n_rejected,
       sum(n[1])::BIGINT AS n_logins, sum(n[2] + n[3])::BIGINT AS n_views,
       sum(n[4])::BIGINT AS n_checkouts
FROM sizes
GROUP BY snapshot
