WITH RECURSIVE
degrees AS (
    SELECT user_id, count(friend_id) AS num_friends, count(*) OVER () AS everyone
    FROM users LEFT JOIN friendships USING (user_id) GROUP BY user_id
),
ranks (step, user_id, num_friends, influence) AS (
    SELECT 0, user_id, num_friends, 1 / everyone FROM degrees
    UNION ALL
    SELECT step + 1, user_id, num_friends,
           0.15 / everyone + 0.85 * (
               coalesce(received, 0)
               + sum(CASE WHEN num_friends = 0 THEN influence ELSE 0 END) OVER () / everyone
           )
    FROM ranks
    JOIN degrees USING (user_id, num_friends)
    LEFT JOIN (
        SELECT friend_id, sum(influence / num_friends) AS received
        FROM ranks JOIN friendships USING (user_id) GROUP BY friend_id
    ) ON friend_id = user_id
    WHERE step < 20
)
SELECT user_id, num_friends, influence FROM ranks WHERE step = 20
