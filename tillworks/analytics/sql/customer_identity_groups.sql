WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
    WHERE customer_id IS NOT NULL
),
ties AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM accounts a JOIN accounts b USING (email)
    WHERE contains(email, '@')
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN ties ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
