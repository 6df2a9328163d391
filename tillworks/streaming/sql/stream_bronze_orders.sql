-- uses: csv_scan_orders
SELECT file_id, count(*) FILTER (NOT malformed) AS n_rows,
       count(*) FILTER (malformed) AS n_quarantined,
       round(coalesce(sum(order_amount), 0), 2) + 0 AS amount_total
FROM csv_scan_orders
GROUP BY file_id
