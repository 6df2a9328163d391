-- uses: valid_orders, silver_products
WITH interest AS (
    SELECT p.product_id, category, count(v.product_id) AS n_views,
           count(DISTINCT user_id) AS n_viewers, count(*) FILTER (added_to_cart) AS n_carts,
           count(*) FILTER (added_to_wishlist) AS n_wishlists
    FROM silver_products p LEFT JOIN feed_views v ON v.product_id = p.product_id
    GROUP BY ALL
),
sales AS (
    SELECT product_id, count(*) AS n, sum(order_amount) AS amount
    FROM valid_orders
    WHERE order_date BETWEEN (SELECT min(ds) FROM feed_views) AND (SELECT max(ds) FROM feed_views)
    GROUP BY product_id
)
SELECT interest.*, coalesce(n, 0) AS n_orders, coalesce(amount, 0) AS revenue,
       n_orders / nullif(n_views, 0) AS orders_per_view
FROM interest LEFT JOIN sales USING (product_id)
