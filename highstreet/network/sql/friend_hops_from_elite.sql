WITH RECURSIVE reached (user_id, hops, nearest_elite_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM user_profiles
    WHERE user_id IS NOT NULL AND regexp_matches(elite, '[0-9]')
    UNION ALL
    SELECT friend_id, min(hops) + 1, min(nearest_elite_id)
    FROM reached JOIN friendships USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY friend_id
)
SELECT user_id, hops, nearest_elite_id FROM users LEFT JOIN reached USING (user_id)
