-- uses: customer_analytics
SELECT row_number() OVER (ORDER BY round(total_spend, 2) DESC, customer_id)::INTEGER AS position, *
FROM customer_analytics
QUALIFY position <= 10
