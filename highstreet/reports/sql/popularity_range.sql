SELECT min(popularity_score) AS min_popularity, max(popularity_score) AS max_popularity
FROM established
