WITH
arrivals AS (
    SELECT user_id, business_id, min(day) AS day FROM single_reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
led AS (
    SELECT DISTINCT own.user_id, own.business_id, true AS is_led
    FROM arrivals own
    JOIN friendships USING (user_id)
    JOIN arrivals friend ON friend.user_id = friend_id AND friend.business_id = own.business_id
    WHERE own.day - friend.day BETWEEN 1 AND 90
)
SELECT business_id, count(*) AS reviewers, count(is_led) AS friend_led,
       friend_led / reviewers AS friend_led_share
FROM arrivals LEFT JOIN led USING (user_id, business_id)
GROUP BY business_id
