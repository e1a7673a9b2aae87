-- uses: clean_orders
SELECT city, count(*) AS n_orders,
       (row_number() OVER (ORDER BY count(*) DESC, city))::INTEGER AS city_rank
FROM clean_orders
WHERE city IS NOT NULL
GROUP BY city
