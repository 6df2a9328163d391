-- uses: parsed_responses
WITH answers AS (FROM parsed_responses WHERE feed = 'views' AND http_status = 200),
elements AS (
    SELECT response_id, generate_subscripts(records, 1) AS position, unnest(records) AS r
    FROM answers
    UNION ALL
    SELECT response_id, 0, NULL FROM answers WHERE records IS NULL
)
SELECT response_id, position::INTEGER AS position, r ->> 'user_id' AS user_id,
       try_cast(r ->> 'view_time' AS TIMESTAMP) AS view_time,
       try_cast((r -> 'product_id')::VARCHAR AS BIGINT) AS product_id,
       try_cast((r -> 'time_on_page')::VARCHAR AS INTEGER) AS time_on_page,
       try_cast((r -> 'scroll_depth_percent')::VARCHAR AS INTEGER) AS scroll_depth_percent,
       try_cast((r -> 'clicked_recommendations')::VARCHAR AS INTEGER) AS clicked_recommendations,
       try_cast((r -> 'added_to_wishlist')::VARCHAR AS BOOLEAN) AS added_to_wishlist,
       try_cast((r -> 'added_to_cart')::VARCHAR AS BOOLEAN) AS added_to_cart,
       position = 0 AS malformed
FROM elements
