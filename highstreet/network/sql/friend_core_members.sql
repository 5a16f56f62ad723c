WITH RECURSIVE dropped (user_id, gone) USING KEY (user_id) AS (
    SELECT user_id, true FROM users LEFT JOIN friendships USING (user_id)
    GROUP BY user_id HAVING count(friend_id) < 10
    UNION ALL
    SELECT user_id, true FROM friendships
    WHERE user_id NOT IN (SELECT user_id FROM recurring.dropped) AND EXISTS (FROM dropped)
    GROUP BY user_id
    HAVING count(*) FILTER (friend_id NOT IN (SELECT user_id FROM recurring.dropped)) < 10
)
SELECT user_id, count(friend_id) AS num_friends,
       user_id NOT IN (SELECT user_id FROM dropped) AS in_core,
       count(friend_id) FILTER (friend_id NOT IN (SELECT user_id FROM dropped)) AS core_friends
FROM users LEFT JOIN friendships USING (user_id)
GROUP BY user_id
