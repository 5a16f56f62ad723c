SELECT main_category, count(*) AS num_businesses, avg(stars) AS average_rating,
       sum(review_count)::BIGINT AS total_reviews
FROM scored_listings
GROUP BY main_category
