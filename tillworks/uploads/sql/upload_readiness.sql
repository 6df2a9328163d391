WITH firsts AS (
    SELECT batch_id, entity, min(arrived_at) AS first_at, count(*) AS n
    FROM csv_files
    GROUP BY ALL
),
batches AS (
    SELECT batch_id, sum(n)::BIGINT AS n_files, list(entity) AS present, min(first_at) AS begun_at,
           max(first_at) FILTER (entity IN ('customers', 'orders', 'payments', 'products'))
               AS last_at
    FROM firsts
    GROUP BY batch_id
)
SELECT batch_id, n_files,
       coalesce(array_to_string(
           [e FOR e IN ['customers', 'orders', 'payments', 'products']
            IF NOT list_contains(present, e)],
           ','), '') AS missing,
       if(missing = '', last_at, NULL) AS ready_at,
       CASE WHEN missing <> '' THEN 'incomplete'
            WHEN last_at > begun_at + INTERVAL 300 SECOND THEN 'late'
            ELSE 'ready'
       END AS status
FROM batches
