-- uses: funnel_paths
SELECT ds, user_id, login_time, view_time, product_id, added_to_cart, checkout_time, total_value
FROM funnel_paths
