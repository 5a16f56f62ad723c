SELECT business_id, name, city, popularity_score, popularity_rank_city, normalized_popularity
FROM ranked_listings
