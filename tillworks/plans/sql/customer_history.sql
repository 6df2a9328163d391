-- uses: silver_customers
WITH updates AS (
    SELECT customer_id, delivered_on AS valid_from, trim(customer_name, ' ') AS customer_name,
           lower(trim(email, ' ')) AS email, trim(city, ' ') AS city, trim(state, ' ') AS state,
           trim(country, ' ') AS country
    FROM customer_updates
    WHERE customer_id IS NOT NULL
),
states AS (
    (SELECT DISTINCT ON (customer_id, valid_from) * FROM updates ORDER BY ALL)
    UNION ALL BY NAME
    FROM silver_customers
),
versions AS (
    FROM states
    QUALIFY [customer_name, email, city, state, country] IS DISTINCT FROM
            lag([customer_name, email, city, state, country])
                OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT *,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
