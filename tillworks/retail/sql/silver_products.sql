WITH typed AS (
    SELECT product_id, trim(COLUMNS(['product_name', 'category', 'subcategory']), ' '),
           try_cast(regexp_extract(
               COLUMNS(['price', 'cost']),
               '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)[[:space:]]*$',
               1) AS DOUBLE)
    FROM raw_products
    WHERE product_id IS NOT NULL
)
SELECT *
FROM (SELECT DISTINCT ON (product_id) *
      FROM typed
      ORDER BY product_id, product_name, category, subcategory, price, cost)
WHERE price >= 0 AND cost >= 0
