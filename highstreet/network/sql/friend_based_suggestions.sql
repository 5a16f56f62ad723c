WITH candidates AS (
    SELECT friendships.user_id, business_id, count(DISTINCT friend_id) AS liking_friends,
           max(popularity_score) AS popularity
    FROM friendships
    JOIN reviews ON reviews.user_id = friend_id AND reviews.stars >= 4
    JOIN established USING (business_id)
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY liking_friends DESC, popularity DESC NULLS LAST, business_id
       )::INT AS place,
       business_id, liking_friends
FROM candidates ANTI JOIN reviewed USING (user_id, business_id)
QUALIFY place <= 5
