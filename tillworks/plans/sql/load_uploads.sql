-- uses: upload_lines, bronze_schema_check
WITH latest AS (
    SELECT DISTINCT ON (batch_id, entity) batch_id, entity, accepted,
           (SELECT count(*) FROM upload_lines l
            WHERE l.file_id = f.file_id AND line_no > 0 AND NOT malformed) AS n_lines,
           (SELECT count(*) FROM upload_lines l
            WHERE l.file_id = f.file_id AND line_no > 0 AND malformed) AS n_malformed
    FROM csv_files f JOIN bronze_schema_check USING (file_id, entity)
    ORDER BY batch_id, entity, arrived_at DESC, file_id DESC
)
SELECT batch_id, status, if(status = 'loaded', COLUMNS('^n_'), 0)
FROM (SELECT batch_id,
             CASE WHEN count(*) < 4 THEN 'incomplete' WHEN bool_and(accepted) THEN 'loaded'
                  ELSE 'refused' END AS status,
             max(n_lines) FILTER (entity = 'customers') AS n_customers,
             max(n_lines) FILTER (entity = 'products') AS n_products,
             max(n_lines) FILTER (entity = 'orders') AS n_orders,
             max(n_lines) FILTER (entity = 'payments') AS n_payments,
             sum(n_malformed)::BIGINT AS n_quarantined
      FROM latest
      GROUP BY batch_id)
