SELECT user_tier, count(*) AS user_count, avg(review_count) AS avg_review_count,
       avg(friend_count) AS avg_friend_count, avg(activity_score) AS avg_activity_score
FROM scored_profiles
GROUP BY user_tier
