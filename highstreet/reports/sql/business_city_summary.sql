SELECT city, count(*) AS num_businesses, avg(stars) AS average_rating,
       sum(review_count)::BIGINT AS total_reviews,
       max(popularity_score) AS max_popularity_score, avg(popularity_score) AS avg_popularity_score
FROM established
GROUP BY city
