-- uses: daily_sales
SELECT row_number() OVER (ORDER BY order_day NULLS FIRST)::INTEGER AS position, *
FROM daily_sales
QUALIFY position <= 10
