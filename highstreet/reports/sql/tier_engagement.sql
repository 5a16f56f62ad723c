WITH
tiers AS (
    SELECT user_id, first(user_tier ORDER BY activity_score DESC NULLS LAST) AS user_tier
    FROM scored_profiles WHERE user_id IS NOT NULL GROUP BY user_id
),
members AS (SELECT user_tier, count(*) AS user_count FROM tiers GROUP BY ALL),
written AS (
    SELECT user_tier, count(*) AS n, avg(stars) AS avg_stars
    FROM tiers JOIN single_reviews USING (user_id) GROUP BY ALL
),
tipped AS (
    SELECT user_tier, count(*) AS n, avg(sentiment_score) AS avg_sentiment
    FROM tiers JOIN kept_tips USING (user_id) JOIN text_sentiments USING (text) GROUP BY ALL
)
SELECT user_tier, user_count, coalesce(written.n, 0) AS num_reviews, avg_stars,
       coalesce(tipped.n, 0) AS tip_count, avg_sentiment
FROM members LEFT JOIN written USING (user_tier) LEFT JOIN tipped USING (user_tier)
