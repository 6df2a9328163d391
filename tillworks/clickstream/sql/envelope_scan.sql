-- uses: envelope_objects
WITH arrays AS (
    SELECT envelope_id, document, unnest(['logins', 'views', 'views', 'checkouts']) AS feed,
           unnest(['login_users', 'product_page_users', 'product_users', 'checkout_users'])
               AS source_key
    FROM envelope_objects
),
elements AS (
    SELECT envelope_id, source_key, feed, generate_subscripts(records, 1) AS position,
           unnest(records) AS r
    FROM (SELECT *, json_extract(document -> source_key, '$[*]') AS records FROM arrays)
)
SELECT envelope_id, source_key, position::INTEGER AS position, feed, r ->> 'user_id' AS user_id,
       try_cast(r ->> (feed[:-2] || '_time') AS TIMESTAMP) AS event_time,
       if(feed = 'views', try_cast((r -> 'product_id')::VARCHAR AS BIGINT), NULL) AS product_id,
       if(feed = 'checkouts', try_cast((r -> 'total_value')::VARCHAR AS DOUBLE), NULL)
           AS total_value
FROM elements
WHERE json_type(r) = 'OBJECT'
