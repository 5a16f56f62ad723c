WITH RECURSIVE labels (user_id, label) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT friend_id, min(changed.label)
    FROM labels changed
    JOIN friendships USING (user_id)
    JOIN recurring.labels known ON known.user_id = friend_id AND changed.label < known.label
    GROUP BY friend_id
)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
