-- uses: product_performance
SELECT row_number() OVER (ORDER BY round(total_revenue, 2) DESC, product_id)::INTEGER AS position, *
FROM product_performance
QUALIFY position <= 10
