-- uses: good_runs
WITH days AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM feed_responses
),
landed AS (
    SELECT DISTINCT ON (feed, ds) feed, ds, len(records) AS n,
           list_sum([try_cast(json_extract(r, 'total_value') AS DOUBLE) FOR r IN records
                     IF json_type(r, 'total_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) AS total
    FROM good_runs
    ORDER BY feed, ds, run_no DESC
)
SELECT ds, max(n) FILTER (feed = 'logins') AS n_logins, max(n) FILTER (feed = 'views') AS n_views,
       max(n) FILTER (feed = 'checkouts') AS n_checkouts,
       max(round(coalesce(total, 0), 2) + 0) FILTER (feed = 'checkouts') AS checkout_total,
       CASE WHEN count(feed) < 3 THEN 'failed' WHEN checkout_total <= 0 THEN 'alarm'
            ELSE 'merge' END AS status,
       if(status = 'merge', sum(n), 0)::BIGINT AS n_bundled
FROM days LEFT JOIN landed USING (ds)
GROUP BY ds
