-- uses: feed_events
WITH days AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM feed_events
)
SELECT days.ds, count(c.ds) AS n_checkouts,
       round(coalesce(sum(total_value), 0), 2) + 0 AS checkout_total,
       if(checkout_total <= 0, 'alarm', 'merge') AS status
FROM days LEFT JOIN feed_checkouts c ON c.ds = days.ds
GROUP BY days.ds
