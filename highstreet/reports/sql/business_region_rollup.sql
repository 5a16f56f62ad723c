SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(DISTINCT business_id) AS num_businesses,
       sum(review_count)::BIGINT AS total_reviews, avg(stars) AS average_rating,
       median(popularity_score) AS median_popularity
FROM established
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0
