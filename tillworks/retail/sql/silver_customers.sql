SELECT DISTINCT ON (customer_id) *
FROM (SELECT customer_id, trim(customer_name, ' ') AS customer_name,
             lower(trim(email, ' ')) AS email, trim(city, ' ') AS city,
             trim(state, ' ') AS state, trim(country, ' ') AS country
      FROM raw_customers
      WHERE customer_id IS NOT NULL)
ORDER BY customer_id, customer_name, email, city, state, country
