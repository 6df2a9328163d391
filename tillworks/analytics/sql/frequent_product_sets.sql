-- uses: valid_orders
WITH RECURSIVE bar AS (
    SELECT count(DISTINCT customer_id) AS n, greatest(10, n / 500) AS needed FROM valid_orders
),
singles AS (
    SELECT product_id, list(DISTINCT customer_id) AS buyers
    FROM valid_orders
    GROUP BY product_id
    HAVING len(buyers) >= (SELECT needed FROM bar)
),
found(ids, buyers) AS (
    SELECT [product_id], buyers FROM singles
    UNION ALL
    SELECT list_append(f.ids, s.product_id), list_intersect(f.buyers, s.buyers) AS shared
    FROM found f JOIN singles s ON s.product_id > f.ids[-1]
    WHERE len(shared) >= (SELECT needed FROM bar)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
       len(buyers) AS n_customers, len(buyers) / (SELECT n FROM bar) AS support
FROM found
WHERE len(ids) > 1
