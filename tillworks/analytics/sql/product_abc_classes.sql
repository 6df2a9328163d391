-- uses: product_performance
WITH ranked AS (
    SELECT product_id, cents, row_number() OVER w AS position, sum(cents) OVER () AS whole,
           coalesce(sum(cents) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS ahead
    FROM (SELECT product_id, round(total_revenue * 100) AS cents FROM product_performance)
    WINDOW w AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, position,
       (ahead + cents) / nullif(whole, 0) AS cumulative_share,
       CASE WHEN ahead * 100 < whole * 80 THEN 'A' WHEN ahead * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
