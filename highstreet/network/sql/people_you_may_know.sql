WITH candidates AS (
    SELECT a.user_id, b.friend_id, count(*) AS mutual_friends
    FROM friendships a JOIN friendships b ON b.user_id = a.friend_id
    WHERE a.user_id <> b.friend_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, friend_id)::INT
           AS place,
       friend_id AS suggested_user_id, mutual_friends
FROM candidates ANTI JOIN friendships USING (user_id, friend_id)
QUALIFY place <= 5
