WITH
used AS (
    SELECT user_id, city, stars, count(*) OVER (PARTITION BY user_id, city) AS in_city
    FROM single_reviews JOIN business_cities USING (business_id)
    WHERE user_id IS NOT NULL AND stars IS NOT NULL
),
marked AS (
    SELECT *, city = first(city) OVER (PARTITION BY user_id ORDER BY in_city DESC, city) AS at_home
    FROM used
)
SELECT city, count(*) FILTER (at_home) AS local_reviews,
       count(*) FILTER (NOT at_home) AS visitor_reviews,
       avg(stars) FILTER (at_home) AS local_rating,
       avg(stars) FILTER (NOT at_home) AS visitor_rating
FROM marked
GROUP BY city
