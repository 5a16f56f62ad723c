SELECT city, category,
       row_number() OVER (
           PARTITION BY city, category ORDER BY max(suggestion_probability) DESC, business_id
       )::INT AS place,
       business_id, max(suggestion_probability) AS suggestion_probability
FROM (SELECT *, unnest(categories) AS category FROM scored_listings)
WHERE city IS NOT NULL AND stars IS NOT NULL AND category <> ''
GROUP BY city, category, business_id
QUALIFY place <= 10
