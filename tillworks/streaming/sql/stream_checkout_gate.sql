-- uses: checkout_gate
SELECT *
FROM checkout_gate
WHERE ds BETWEEN (SELECT min(ds) FROM feed_checkouts) AND (SELECT max(ds) FROM feed_checkouts)
